"""Maintenance jobs and data quality checks for the silver table."""

from pyspark.sql import DataFrame, SparkSession

from spoolwatch.operators import continuity, daily, repeats
from spoolwatch.plans.maintenance import (
    compact_silver,
    deduplicate_silver,
    relabel_silver,
)
from spoolwatch.plans.upsert import load_keyed_silver, merge_messages
from spoolwatch.queries import sql
from spoolwatch.schemas import MONITORED_SENSORS, READING_KEY
from spoolwatch.sources.dataset import Dataset
from spoolwatch.sources.storage import new_workspace_path


def silver_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver by engine and cycle and return the rewritten table."""
    workspace_path = new_workspace_path(spark, "deduplicated")
    deduplicated_df = deduplicate_silver(
        Dataset(spark, data_dir).silver,
        f"{workspace_path}/silver",
        f"{workspace_path}/quarantine",
    )
    return deduplicated_df.select(
        *READING_KEY, *MONITORED_SENSORS, "processed_at", "copy_count"
    )


SILVER_DEDUP_SQL = f"""
    SELECT engine_id, cycle, {sql.MONITORED_COLUMNS_SQL}, processed_at, count(*) OVER reading AS copy_count
    FROM silver_readings WHERE {sql.HAS_READING_KEY} WINDOW reading AS (PARTITION BY engine_id, cycle)
    QUALIFY row_number() OVER (reading ORDER BY processed_at DESC, {sql.SENSORS_DESC_ORDER}) = 1
"""


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver into a keyed table, upsert the topic's messages and return the merged table."""
    dataset = Dataset(spark, data_dir)
    table = load_keyed_silver(dataset.silver, new_workspace_path(spark, "keyed-silver"))
    merge_messages(table, dataset.topic.read())
    return table.read().select(*READING_KEY, *MONITORED_SENSORS, "merge_action")


SILVER_UPSERT_SQL = f"""
    WITH {sql.MESSAGES_CTE}, readings AS (SELECT * FROM silver_readings UNION ALL BY NAME SELECT * FROM messages)
    SELECT engine_id, cycle, {sql.MONITORED_COLUMNS_SQL},
           CASE WHEN sent_at IS NULL THEN 'KEPT' WHEN count(processed_at) OVER reading = 0 THEN 'INSERTED'
                ELSE 'REPLACED' END AS merge_action
    FROM readings WHERE {sql.HAS_READING_KEY} WINDOW reading AS (PARTITION BY engine_id, cycle)
    QUALIFY row_number() OVER (
        reading ORDER BY sent_at DESC NULLS LAST, partition_id DESC, log_offset DESC, processed_at DESC,
                         {sql.SENSORS_DESC_ORDER}
    ) = 1
"""


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact silver into daily partitions and return summary statistics for each day."""
    compacted_df = compact_silver(
        Dataset(spark, data_dir).silver, new_workspace_path(spark, "compacted")
    )
    return daily.describe_days(compacted_df)


SILVER_COMPACTION_SQL = f"""
    SELECT processed_at::DATE AS processed_date, count(*) AS row_count,
           count(DISTINCT engine_id) AS engine_count, count(DISTINCT processed_at) AS batch_count,
           count(*) FILTER (NOT ({sql.HAS_READING_KEY})) AS null_key_rows,
           count(*) FILTER (NOT {sql.ALL_FINITE}) AS bad_sensor_rows,
           min(processed_at) AS first_processed_at, max(processed_at) AS last_processed_at
    FROM silver_readings GROUP BY ALL
"""


def silver_relabel_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill silver with the current labels and return a daily summary of the changes."""
    return relabel_silver(
        Dataset(spark, data_dir).silver, new_workspace_path(spark, "relabelled")
    )


SILVER_RELABEL_BACKFILL_SQL = f"""
    WITH {sql.SILVER_CTE}
    SELECT processed_at::DATE AS processed_date, anomaly_status AS stored_label, label AS new_label,
           count(*) AS reading_count, count(DISTINCT engine_id) AS engine_count,
           anomaly_status <> label AS changed
    FROM silver GROUP BY ALL
"""


def replay_impact_on_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engines whose duplicate readings inflate their counts and may affect their health status."""
    return repeats.replay_impact(Dataset(spark, data_dir).silver)


REPLAY_IMPACT_ON_HEALTH_SQL = f"""
    WITH {sql.SILVER_CTE}
    SELECT engine_id, count(*) AS total_records, count(DISTINCT cycle) AS distinct_cycles,
           {sql.ANOMALY_COUNT} AS anomaly_count,
           count(DISTINCT cycle) FILTER (label <> 'NORMAL') AS anomalous_cycles,
           {sql.status()} AS status_as_stored, {sql.status("anomalous_cycles")} AS status_without_repeats
    FROM silver WHERE {sql.HAS_READING_KEY} GROUP BY engine_id HAVING total_records > distinct_cycles
"""


def cycle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of cycles missing from each engine's history."""
    return continuity.cycle_gaps(Dataset(spark, data_dir).silver)


CYCLE_GAPS_SQL = f"""
    WITH steps AS (
        SELECT engine_id, cycle, lag(cycle) OVER (PARTITION BY engine_id ORDER BY cycle) AS previous
        FROM silver_readings WHERE {sql.HAS_READING_KEY}
    )
    SELECT engine_id, previous + 1 AS first_missing, cycle - 1 AS last_missing,
           cycle::BIGINT - previous - 1 AS missing_count
    FROM steps WHERE missing_count > 0
"""


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-order cycles, first ingested after a higher cycle of the same engine."""
    return continuity.late_readings(Dataset(spark, data_dir).silver)


LATE_READINGS_SQL = f"""
    SELECT engine_id, cycle, min(processed_at) AS arrived_at,
           min(arrived_at) OVER (PARTITION BY engine_id ORDER BY cycle DESC) AS overtaken_at,
           epoch_us(arrived_at) - epoch_us(overtaken_at) AS delay_micros
    FROM silver_readings WHERE {sql.HAS_READING_KEY} GROUP BY engine_id, cycle QUALIFY delay_micros > 0
"""


def ingest_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver ingestion gaps longer than 15 minutes, during which a gold refresh had no new data."""
    return continuity.ingest_outages(Dataset(spark, data_dir).silver)


INGEST_OUTAGES_SQL = """
    SELECT lag(processed_at) OVER (ORDER BY processed_at) AS stopped_at, processed_at AS resumed_at,
           epoch_us(processed_at) - epoch_us(stopped_at) AS outage_micros, count(*) AS catch_up_readings
    FROM silver_readings GROUP BY processed_at QUALIFY outage_micros > 900000000
"""


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensors that reported the same value for five or more consecutive cycles."""
    return continuity.stuck_sensors(Dataset(spark, data_dir).silver)


STUCK_SENSORS_SQL = f"""
    WITH {sql.FINITE_VALUES_CTE}, cycles AS (
        SELECT engine_id, sensor, cycle, max(value) AS stuck_value,
               cycle - row_number() OVER (PARTITION BY engine_id, sensor, stuck_value ORDER BY cycle) AS run
        FROM finite_values WHERE {sql.HAS_READING_KEY} GROUP BY engine_id, sensor, cycle
    )
    SELECT engine_id, sensor, min(cycle) AS first_cycle, max(cycle) AS last_cycle, count(*) AS cycle_count,
           stuck_value
    FROM cycles GROUP BY engine_id, sensor, stuck_value, run HAVING cycle_count >= 5
"""
