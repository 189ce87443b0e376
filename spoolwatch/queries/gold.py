"""Queries that build the gold table by full refresh or incremental merge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spoolwatch.plans.chain import (
    WarehousePaths,
    ingest_and_compare_status,
    run_files_to_gold,
)
from spoolwatch.plans.incremental import IncrementalGold
from spoolwatch.plans.maintenance import compact_silver
from spoolwatch.plans.refresh import read_gold, refresh_gold, write_gold
from spoolwatch.plans.retention import Archive
from spoolwatch.queries import sql
from spoolwatch.sources.dataset import Dataset
from spoolwatch.sources.storage import new_workspace_path
from spoolwatch.sources.tables import read_silver, replace_table
from spoolwatch.sources.topics import FolderTopic
from spoolwatch.streaming.consumer import start_consumer
from spoolwatch.streaming.sinks import StreamRun


def engine_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild gold from all silver readings and read back the written table."""
    gold_path = new_workspace_path(spark, "gold")
    refresh_gold(spark, Dataset(spark, data_dir).silver_path, gold_path)
    return read_gold(spark, gold_path).drop("analytics_updated_at")


ENGINE_HEALTH_SUMMARY_SQL = f"WITH {sql.GOLD_CTE} SELECT * FROM gold"


def gold_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold incrementally by merging one day of readings at a time."""
    incremental_gold = IncrementalGold(spark, new_workspace_path(spark, "daily-gold"))
    incremental_gold.merge(Dataset(spark, data_dir).silver)
    return incremental_gold.read().select(
        "engine_id",
        "day_count",
        "total_records",
        "latest_cycle",
        "avg_temperature",
        "max_temperature",
        "total_anomaly_count",
        "health_status",
    )


GOLD_INCREMENTAL_MERGE_SQL = f"""
    WITH {sql.GOLD_CTE}, days AS (
        SELECT engine_id AS id, count(DISTINCT processed_at::DATE) AS day_count FROM silver GROUP BY id
    )
    SELECT engine_id, day_count, total_records, latest_cycle, avg_temperature, max_temperature,
           total_anomaly_count, health_status
    FROM gold JOIN days ON engine_id IS NOT DISTINCT FROM id
"""


def append_and_refresh_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a copy of silver, refresh gold and return each engine's previous and current status."""
    dataset = Dataset(spark, data_dir)
    warehouse = _build_warehouse_paths(new_workspace_path(spark, "routine"))
    if not replace_table(dataset.silver, warehouse.silver).isEmpty():
        refresh_gold(spark, warehouse.silver, warehouse.gold)
    return ingest_and_compare_status(spark, dataset.topic, warehouse)


APPEND_AND_REFRESH_HEALTH_SQL = f"""
    WITH {sql.SILVER_CTE}, {sql.MESSAGES_CTE}, readings AS (
        SELECT engine_id, label, temperature_sensor, true AS stored FROM silver
        UNION ALL SELECT engine_id, label, temperature_sensor, false FROM messages
    ), engines AS (
        SELECT engine_id, {sql.status()} AS health_status, count(*) AS total_records,
               count(*) FILTER (NOT stored) AS new_records, {sql.ANOMALY_COUNT} AS total_anomaly_count,
               count(*) FILTER (stored AND label <> 'NORMAL') AS old_anomalies,
               max(temperature_sensor) FILTER (stored) AS old_peak
        FROM readings GROUP BY engine_id
    )
    SELECT engine_id,
           IF(total_records > new_records, {sql.status("old_anomalies", "old_peak")}, NULL) AS previous_status,
           health_status, total_records, new_records, total_anomaly_count
    FROM engines
"""


def files_to_fleet_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from raw files through the topic and silver, then read back gold."""
    dataset = Dataset(spark, data_dir)
    root = new_workspace_path(spark, "chain")
    gold_df = run_files_to_gold(
        dataset.files,
        dataset.lines,
        FolderTopic(spark, f"{root}/topic"),
        _build_warehouse_paths(root),
    )
    return gold_df.select(
        "engine_id",
        "total_records",
        "first_cycle",
        "latest_cycle",
        "avg_temperature",
        "max_temperature",
        "normal_count",
        "high_temperature_count",
        "low_pressure_count",
        "high_fuel_flow_count",
        "health_status",
    )


FILES_TO_FLEET_HEALTH_SQL = f"""
    WITH {sql.RECORDS_CTE}, {sql.gold("(SELECT *, NULL AS processed_at FROM records)")}
    SELECT * EXCLUDE (avg_pressure, avg_rpm, avg_fuel_flow, last_processed_at, total_anomaly_count) FROM gold
"""


def silver_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all but the last week of a silver copy, stream the topic into it and rebuild gold from full history."""
    dataset = Dataset(spark, data_dir)
    root = new_workspace_path(spark, "retention")
    warehouse = _build_warehouse_paths(root)
    archive = Archive(spark, f"{root}/archive")
    compact_silver(dataset.silver, warehouse.silver)
    archive.take_expired(warehouse.silver)
    start_consumer(
        dataset.topic.stream(),
        warehouse.silver,
        StreamRun.backlog(warehouse.checkpoint),
    ).awaitTermination()
    archived_df, live_df = (
        read_silver(spark, path, missing_ok=True)
        for path in (archive.path, warehouse.silver)
    )
    write_gold(live_df, warehouse.gold, archive=archive)
    tagged_df = archived_df.selectExpr("engine_id AS id", "true AS moved").union(
        live_df.selectExpr("engine_id", "false")
    )
    counts_df = tagged_df.groupBy("id").agg(
        expr("count_if(moved) AS archived_records"),
        expr("count_if(NOT moved) AS live_records"),
    )
    lifetime_columns = (
        "total_records",
        "first_cycle",
        "total_anomaly_count",
        "health_status",
    )
    joined_df = read_gold(spark, warehouse.gold).join(
        counts_df, expr("engine_id <=> id")
    )
    return joined_df.select(
        "engine_id", "archived_records", "live_records", *lifetime_columns
    )


SILVER_RETENTION_SQL = f"""
    WITH {sql.SILVER_CTE}, {sql.MESSAGES_CTE}, readings AS (
        SELECT engine_id, cycle, label, temperature_sensor,
               max(processed_at::DATE) OVER () - processed_at::DATE > 6 AS moved FROM silver
        UNION ALL SELECT engine_id, cycle, label, temperature_sensor, false FROM messages
    )
    SELECT engine_id, count(*) FILTER (moved) AS archived_records, count(*) FILTER (NOT moved) AS live_records,
           count(*) AS total_records, min(cycle) AS first_cycle, {sql.ANOMALY_COUNT} AS total_anomaly_count,
           {sql.status()} AS health_status
    FROM readings GROUP BY engine_id
"""


def _build_warehouse_paths(folder: str) -> WarehousePaths:
    return WarehousePaths(f"{folder}/silver", f"{folder}/gold", f"{folder}/checkpoint")
