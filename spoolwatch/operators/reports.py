"""Dashboard reports, built as lazy queries on gold and silver. Reading labels are recomputed at query time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    lit,
    spark_partition_id,
)

from spoolwatch.operators.readings import HAS_ENGINE
from spoolwatch.policy import DEFAULT_POLICY, STATUSES, HealthPolicy, count_column
from spoolwatch.scaling.ranking import first_per_group, top_n
from spoolwatch.schemas import MONITORED_SENSORS, READING_KEY

# Default row limits for the recent readings report and the gold preview.
RECENT_READINGS = 200
PREVIEW_ROWS = 20


def fleet_totals(gold: DataFrame) -> DataFrame:
    """Compute fleet summary metrics. Readings with a null engine id contribute to record and status counts."""
    total_records_sql = "coalesce(sum(total_records), 0)"
    return gold.selectExpr(
        "count(engine_id) AS total_engines",
        f"{total_records_sql} AS total_records",
        f"format_number({total_records_sql}, 0) AS total_records_text",
        *(
            f"count_if(health_status = '{status}') AS {count_column(status)}"
            for status in STATUSES
        ),
    )


def compute_health_distribution(gold: DataFrame) -> DataFrame:
    """Count engines for each health status present, ranked by descending count."""
    counts = gold.groupBy("health_status").agg(count("*").alias("engine_count"))
    ranked = top_n(counts, [desc("engine_count"), "health_status"], len(STATUSES))
    return ranked.select(*counts.columns, "rank_no")


def health_table(gold: DataFrame) -> DataFrame:
    """Return each engine's cycle range, sensor statistics and status, ordered by engine id."""
    return gold.select(
        "engine_id",
        "total_records",
        "first_cycle",
        "latest_cycle",
        "avg_temperature",
        "max_temperature",
        "avg_pressure",
        "avg_rpm",
        "avg_fuel_flow",
        "total_anomaly_count",
        "health_status",
    ).orderBy(asc_nulls_last("engine_id"))


def build_anomaly_table(
    gold: DataFrame, policy: HealthPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each engine's reading counts per label, ordered by engine id."""
    counts = gold.select(
        "engine_id",
        *map(count_column, policy.labels),
        "total_anomaly_count",
        "health_status",
    )
    return counts.orderBy(asc_nulls_last("engine_id"))


def build_anomaly_series(
    gold: DataFrame, policy: HealthPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Unpivot anomaly counts to one row per engine and label, for a stacked chart."""
    count_columns = [
        col(count_column(label)).alias(label) for label in policy.anomaly_labels
    ]
    return gold.unpivot("engine_id", count_columns, "anomaly_label", "reading_count")


def preview_gold(gold: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``limit`` gold rows by engine id, each with the table's total row count."""
    preview = gold.select(
        "engine_id", "total_records", "total_anomaly_count", "health_status"
    )
    return top_n(preview, ["engine_id"], limit).withColumn(
        "gold_rows", gold.selectExpr("count(*)").scalar()
    )


def get_reading_labels(
    silver: DataFrame, policy: HealthPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return every reading with its label recomputed from ``policy``."""
    label = policy.label().alias("display_anomaly_status")
    return silver.select(*READING_KEY, *MONITORED_SENSORS, label, "processed_at")


def count_by_label(silver: DataFrame) -> DataFrame:
    """Count readings and distinct engines per stored label, for inspecting streaming output."""
    return silver.groupBy("anomaly_status").agg(
        count("*").alias("reading_count"),
        count_distinct("engine_id").alias("engine_count"),
    )


def list_engines(silver: DataFrame) -> DataFrame:
    """Return the distinct non-null engine ids in ascending order."""
    return silver.select("engine_id").filter(HAS_ENGINE).distinct().orderBy("engine_id")


def get_temperature_trend(
    silver: DataFrame, engine_id: int | None = None, engines: DataFrame | None = None
) -> DataFrame:
    """Return one engine's temperatures ordered by cycle.

    ``engine_id`` defaults to the lowest id in ``engines``, or in ``silver`` if ``engines`` is not given.
    """
    min_engine_id = (silver if engines is None else engines).agg(F.min("engine_id"))
    selected_id = min_engine_id.scalar() if engine_id is None else lit(engine_id)
    readings = silver.filter(col("engine_id") == selected_id).select(
        *READING_KEY, "temperature_sensor"
    )
    # Salt the sort key with the partition id so a heavily duplicated cycle can be split across partitions.
    salted = readings.withColumn("origin", spark_partition_id())
    return salted.orderBy(asc_nulls_last("cycle"), "origin").drop("origin")


def latest_snapshot(
    silver: DataFrame, policy: HealthPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each engine's highest-cycle reading, breaking ties by latest ``processed_at``, then greatest values."""
    sort_order = [desc(name) for name in ("cycle", "processed_at", *MONITORED_SENSORS)]
    return get_reading_labels(
        first_per_group(silver.filter(HAS_ENGINE), ["engine_id"], sort_order), policy
    )


def recent_readings(
    silver: DataFrame,
    policy: HealthPolicy = DEFAULT_POLICY,
    limit: int = RECENT_READINGS,
) -> DataFrame:
    """Return the ``limit`` most recently processed readings.

    All rows in a batch share one timestamp, so additional sort keys break ties deterministically.
    """
    sort_order = [
        desc("processed_at"),
        asc_nulls_last("engine_id"),
        *map(desc, ("cycle", *MONITORED_SENSORS)),
    ]
    return top_n(get_reading_labels(silver, policy), sort_order, limit)


def build_dashboard_reports(
    gold: DataFrame,
    silver: DataFrame,
    policy: HealthPolicy = DEFAULT_POLICY,
    engine_id: int | None = None,
    *,
    gold_is_current: bool = False,
) -> dict[str, DataFrame]:
    """Build all nine reports, keyed by name. ``engine_id`` selects the engine for the temperature trend.

    Set ``gold_is_current`` if ``gold`` was just built from ``silver``. Both then contain the same engines, so
    the ids are read from gold, which saves two scans of silver.
    """
    engines = gold if gold_is_current else silver
    return {
        "fleet_totals": fleet_totals(gold),
        "health_distribution": compute_health_distribution(gold),
        "health_table": health_table(gold),
        "anomaly_table": build_anomaly_table(gold, policy),
        "anomaly_series": build_anomaly_series(gold, policy),
        "engine_list": list_engines(engines),
        "temperature_trend": get_temperature_trend(silver, engine_id, engines),
        "latest_snapshot": latest_snapshot(silver, policy),
        "recent_readings": recent_readings(silver, policy),
    }
