"""Data quality checks for telemetry source files: malformed lines, id collisions and anomaly rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from spoolwatch.operators.readings import rename_monitored_sensors
from spoolwatch.operators.records import line_fields, telemetry_files
from spoolwatch.policy import DEFAULT_POLICY, HealthPolicy
from spoolwatch.schemas import RECORD_FIELDS, UNIT_KEY

_FIELD_COUNT = len(RECORD_FIELDS)


def count_lines_by_error(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each telemetry file's lines by error type in a single pass.

    Valid lines aggregate to a few rows per file. A line with too few fields or a non-numeric field gets its
    own row, with ``line_no`` and ``line`` preserved for quarantine.
    """
    invalid_number_sql = "(abs(try_cast(field AS DOUBLE)) < double('inf')) IS NOT TRUE"
    return (
        lines.select("*", line_fields())
        .selectExpr(
            "*",
            "size(fields) = 0 AS blank",
            f"size(fields) BETWEEN 1 AND {_FIELD_COUNT - 1} AS too_short",
            f"size(fields) > {_FIELD_COUNT} AS too_long",
            f"exists(slice(fields, 1, {_FIELD_COUNT}), field -> {invalid_number_sql}) AS bad_number",
        )
        .withColumns(
            {
                c: expr(f"IF(too_short OR bad_number, {c}, NULL)")
                for c in ("line_no", "line")
            }
        )
        .groupBy(
            "file_id", "line_no", "line", "blank", "too_short", "too_long", "bad_number"
        )
        .count()
        .join(telemetry_files(files), "file_id", "left_semi")
    )


def bad_lines(line_counts: DataFrame) -> DataFrame:
    """Return the lines to quarantine with their error flags."""
    return line_counts.filter("too_short OR bad_number").select(
        "file_id", "line_no", "line", "too_short", "bad_number"
    )


def file_verdicts(files: DataFrame, line_counts: DataFrame) -> DataFrame:
    """Return one validation result per telemetry file, ``accepted`` if it has records and no bad lines."""
    count_filters = {
        "record_count": "NOT blank",
        "blank_lines": "blank",
        "short_lines": "too_short",
        "long_lines": "too_long",
        "bad_number_lines": "bad_number",
    }
    totals = line_counts.groupBy("file_id").agg(
        *(
            expr(f"sum(count) FILTER (WHERE {condition}) AS {name}")
            for name, condition in count_filters.items()
        ),
        F.min("line_no").alias("first_bad_line"),
    )
    return (
        telemetry_files(files)
        .select("file_id", "file_name")
        .join(totals, "file_id", "left")
        .fillna(0, list(count_filters))
        .withColumn("accepted", expr("record_count > 0 AND first_bad_line IS NULL"))
    )


def find_id_collisions(engine_records: DataFrame) -> DataFrame:
    """Find units in different files that share an engine id because a unit number exceeded the id stride."""
    return (
        engine_records.filter("engine_id IS NOT NULL")
        .groupBy("engine_id", *UNIT_KEY)
        .agg(count("*").alias("record_count"))
        .withColumn("file_count", count("*").over(Window.partitionBy("engine_id")))
        .filter("file_count > 1")
    )


def anomaly_rollup(
    records: DataFrame, policy: HealthPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count units, records and anomalies by subset and file kind, with subtotals and a grand total."""
    unit_totals = (
        rename_monitored_sensors(records)
        .groupBy("subset", "kind", *UNIT_KEY)
        .agg(
            count("*").alias("records"),
            count_if(policy.is_anomaly()).alias("anomalies"),
        )
    )
    return (
        unit_totals.rollup("subset", "kind")
        .agg(
            expr(
                "CASE grouping_id() WHEN 0 THEN 'detail' WHEN 1 THEN 'subset' ELSE 'total' END AS grain"
            ),
            count("unit_no").alias("unit_count"),
            F.sum("records").alias("record_count"),
            F.sum("anomalies").alias("anomaly_count"),
        )
        .select(
            "grain", "subset", "kind", "unit_count", "record_count", "anomaly_count"
        )
        .withColumn("anomaly_rate", expr("anomaly_count / record_count"))
    )
