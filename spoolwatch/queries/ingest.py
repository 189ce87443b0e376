"""Queries that parse, validate and publish raw telemetry files."""

from pyspark.sql import DataFrame, SparkSession

from spoolwatch.operators import file_audit
from spoolwatch.operators.messages import TOP_LEVEL_FIELDS, decode, encode
from spoolwatch.operators.readings import rename_monitored_sensors
from spoolwatch.operators.records import (
    engine_records,
    take_first_record_lines,
    scan_records,
)
from spoolwatch.plans.publish import publish_files, validate_files
from spoolwatch.queries import sql
from spoolwatch.schemas import RECORD_FIELDS, SENSOR_COLUMNS
from spoolwatch.sources.dataset import Dataset
from spoolwatch.sources.storage import new_workspace_path
from spoolwatch.sources.tables import read_table
from spoolwatch.sources.topics import FolderTopic


def raw_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every record in the test and train files into 26 typed columns."""
    dataset = Dataset(spark, data_dir)
    return scan_records(dataset.files, dataset.lines).drop("kind", "subset")


RAW_TEXT_SCAN_SQL = f"WITH {sql.RECORDS_CTE} SELECT file_id, line_no, {', '.join(RECORD_FIELDS)} FROM records"


def ingest_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records a capped ingest would publish: the first 50,000 in file and line order."""
    dataset = Dataset(spark, data_dir)
    df = rename_monitored_sensors(
        engine_records(
            dataset.files, take_first_record_lines(dataset.files, dataset.lines)
        )
    )
    return df.select(
        "record_no", "file_id", "line_no", "engine_id", "cycle", "temperature_sensor"
    )


INGEST_CAP_SQL = f"""
    WITH {sql.RECORDS_CTE}
    SELECT row_number() OVER (ORDER BY file_id, line_no) AS record_no, file_id, line_no, engine_id, cycle,
           temperature_sensor
    FROM records QUALIFY record_no <= 50000
"""


def publish_telemetry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every record as JSON and return the topic's messages with their source file and line number."""
    dataset = Dataset(spark, data_dir)
    topic = FolderTopic(spark, new_workspace_path(spark, "topic"))
    publish_files(dataset.files, dataset.lines, topic)
    schema = "file_id BIGINT, line_no BIGINT, engine_id BIGINT, cycle INT, value STRING"
    return read_table(spark, topic.path, schema)


def message_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every record to show that the producer and consumer formats are compatible."""
    dataset = Dataset(spark, data_dir)
    messages_df = encode(engine_records(dataset.files, dataset.lines)).select(
        "file_id", "line_no", "value"
    )
    return decode(messages_df).drop("value", "readable")


MESSAGE_ROUND_TRIP_SQL = f"""
    WITH {sql.RECORDS_CTE} SELECT file_id, line_no, {", ".join([*TOP_LEVEL_FIELDS, *SENSOR_COLUMNS])} FROM records
"""


def raw_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid files, quarantine malformed lines from rejected files and return per-file validation results."""
    dataset = Dataset(spark, data_dir)
    root = new_workspace_path(spark, "validation")
    return validate_files(
        dataset.files, dataset.lines, f"{root}/records", f"{root}/quarantine"
    )


RAW_FILE_VALIDATION_SQL = f"""
    WITH {sql.RECORDS_CTE}, checked AS (
        SELECT file_id, line_no, len(fields) AS width, list_count(numbers[:26]) < len(numbers[:26]) AS bad
        FROM lines
    )
    SELECT file_id, file_name, count(*) FILTER (width > 0) AS record_count,
           count(*) FILTER (width = 0) AS blank_lines, count(*) FILTER (width BETWEEN 1 AND 25) AS short_lines,
           count(*) FILTER (width > 26) AS long_lines, count(*) FILTER (bad) AS bad_number_lines,
           min(line_no) FILTER (bad OR width BETWEEN 1 AND 25) AS first_bad_line,
           record_count > 0 AND first_bad_line IS NULL AS accepted
    FROM files LEFT JOIN checked USING (file_id) GROUP BY file_id, file_name
"""


def engine_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units from different files that the per-file offset maps to the same engine ID."""
    dataset = Dataset(spark, data_dir)
    return file_audit.find_id_collisions(engine_records(dataset.files, dataset.lines))


ENGINE_ID_COLLISIONS_SQL = f"""
    WITH {sql.RECORDS_CTE}
    SELECT engine_id, file_id, unit_no, count(*) AS record_count,
           count(*) OVER (PARTITION BY engine_id) AS file_count
    FROM records WHERE unit_no IS NOT NULL GROUP BY engine_id, file_id, unit_no QUALIFY file_count > 1
"""


def subset_anomaly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly rates by subset and file kind, with subtotals."""
    dataset = Dataset(spark, data_dir)
    return file_audit.anomaly_rollup(scan_records(dataset.files, dataset.lines))


SUBSET_ANOMALY_ROLLUP_SQL = f"""
    WITH {sql.RECORDS_CTE}
    SELECT ['detail', 'subset', 'total'][1 + grouping(subset) + grouping(kind)] AS grain, subset, kind,
           count(DISTINCT (file_id, unit_no)) FILTER (unit_no IS NOT NULL) AS unit_count,
           count(*) AS record_count, {sql.ANOMALY_COUNT} AS anomaly_count,
           anomaly_count / record_count AS anomaly_rate
    FROM records GROUP BY ROLLUP (subset, kind) HAVING count(*) > 0
"""
