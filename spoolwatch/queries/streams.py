"""Queries that run a streaming job over the whole topic and return the final contents of its output tables."""

from pyspark.sql import DataFrame, SparkSession

from spoolwatch.operators.records import scan_records
from spoolwatch.operators.reports import count_by_label
from spoolwatch.queries import sql
from spoolwatch.schemas import MESSAGE_KEY, READING_COLUMNS, SETTING_COLUMNS
from spoolwatch.sources.dataset import Dataset
from spoolwatch.sources.keyed_table import KeyedTable
from spoolwatch.sources.storage import new_workspace_path
from spoolwatch.sources.tables import read_silver, read_table
from spoolwatch.streaming import (
    alerts,
    compound_faults,
    consumer,
    live_tables,
    scoring,
    windows,
)
from spoolwatch.streaming.sinks import StreamRun, await_streams


def stream_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into an empty silver table."""
    messages_df, silver_path, config = _prepare_stream(spark, data_dir, "silver")
    consumer.start_consumer(messages_df, silver_path, config).awaitTermination()
    return read_silver(spark, silver_path).drop("processed_at")


STREAM_TO_SILVER_SQL = f"""
    WITH {sql.MESSAGES_CTE} SELECT {", ".join(READING_COLUMNS)}, label AS anomaly_status FROM messages
"""


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the topic to the silver and monitor sinks and return each sink's counts by label."""
    messages_df, output_path, config = _prepare_stream(spark, data_dir, "fan-out")
    streams = consumer.start_fan_out(
        messages_df,
        f"{output_path}/silver",
        config,
        monitor_path=f"{output_path}/monitor",
    )
    await_streams(streams, config)
    silver_counts_df, monitor_counts_df = (
        count_by_label(read_silver(spark, f"{output_path}/{sink}")).selectExpr(
            f"'{sink}' AS sink", "*"
        )
        for sink in ("silver", "monitor")
    )
    return silver_counts_df.union(monitor_counts_df)


STREAM_FAN_OUT_SQL = f"""
    WITH {sql.MESSAGES_CTE}
    SELECT unnest(['silver', 'monitor']) AS sink, label AS anomaly_status, count(*) AS reading_count,
           count(DISTINCT engine_id) AS engine_count
    FROM messages GROUP BY label
"""


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into silver, quarantining invalid messages, and return the quarantine table."""
    messages_df, output_path, config = _prepare_stream(spark, data_dir, "screening")
    consumer.start_validated_ingest(
        messages_df, f"{output_path}/silver", f"{output_path}/quarantine", config
    ).awaitTermination()
    return read_table(
        spark, f"{output_path}/quarantine", consumer.QUARANTINE_SCHEMA, missing_ok=True
    ).selectExpr(
        *MESSAGE_KEY,
        "sent_at",
        "reason",
        "engine_id",
        "coalesce(octet_length(value), 0L) AS payload_bytes",
    )


MESSAGE_QUARANTINE_SQL = f"""
    WITH {sql.MESSAGES_CTE}
    SELECT partition_id, log_offset, sent_at,
           CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'EMPTY' WHEN body IS NULL THEN 'UNREADABLE'
                WHEN engine_id IS NULL THEN 'NO_ENGINE_ID' WHEN cycle IS NULL THEN 'NO_CYCLE'
                WHEN NOT {sql.ALL_FINITE} THEN 'BAD_SENSOR' END AS reason,
           engine_id, coalesce(octet_length(value), 0) AS payload_bytes
    FROM messages WHERE reason IS NOT NULL
"""


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into silver, dropping duplicate readings."""
    messages_df, silver_path, config = _prepare_stream(spark, data_dir, "distinct")
    consumer.start_deduplication(messages_df, silver_path, config).awaitTermination()
    return read_silver(spark, silver_path, missing_ok=True).drop(
        *SETTING_COLUMNS, "processed_at"
    )


STREAM_DEDUP_SQL = f"""
    WITH {sql.MESSAGES_CTE}
    SELECT DISTINCT engine_id, cycle, {sql.MONITORED_COLUMNS_SQL}, label AS anomaly_status FROM messages WHERE {sql.HAS_READING_KEY}
"""


def stream_engine_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engine's health, updated incrementally from the topic."""
    messages_df, output_path, config = _prepare_stream(spark, data_dir, "live-health")
    live_tables.start_live_health(messages_df, output_path, config).awaitTermination()
    return KeyedTable.open(spark, output_path).read()


STREAM_ENGINE_HEALTH_SQL = f"""
    WITH {sql.MESSAGES_CTE}
    SELECT engine_id, count(*) AS total_records, max(cycle) AS latest_cycle, {sql.LABEL_COUNTS},
           max(sent_at) AS last_sent_at, {sql.status()} AS health_status
    FROM messages GROUP BY engine_id
"""


def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engine's latest reading, updated incrementally from the topic."""
    messages_df, output_path, config = _prepare_stream(spark, data_dir, "live-snapshot")
    live_tables.start_live_snapshot(messages_df, output_path, config).awaitTermination()
    return KeyedTable.open(spark, output_path).read()


STREAM_LATEST_SNAPSHOT_SQL = f"""
    WITH {sql.MESSAGES_CTE}
    SELECT engine_id, cycle, {sql.MONITORED_COLUMNS_SQL}, label AS anomaly_status, sent_at
    FROM messages WHERE engine_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY engine_id ORDER BY cycle DESC NULLS LAST, sent_at DESC, partition_id DESC, log_offset DESC
    ) = 1
"""


def stream_status_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each time incoming messages escalated an engine's health status."""
    messages_df, output_path, config = _prepare_stream(spark, data_dir, "alerts")
    alerts.start_status_alerts(
        messages_df, Dataset(spark, data_dir).silver, output_path, config
    ).awaitTermination()
    return alerts.read_alerts(spark, output_path)


STREAM_STATUS_ALERTS_SQL = f"""
    WITH {sql.SILVER_CTE}, {sql.MESSAGES_CTE}, readings AS (
        SELECT engine_id, label, temperature_sensor, sent_at FROM messages
        UNION ALL SELECT engine_id, label, temperature_sensor, TIMESTAMP '-infinity' FROM silver
    ), timeline AS (
        SELECT DISTINCT engine_id, sent_at, {sql.ANOMALY_COUNT} OVER so_far AS anomaly_count,
               {sql.status("anomaly_count", "max(temperature_sensor) OVER so_far")} AS new_status
        FROM readings WHERE engine_id IS NOT NULL WINDOW so_far AS (PARTITION BY engine_id ORDER BY sent_at)
    )
    SELECT engine_id, new_status,
           lag(new_status, 1, 'HEALTHY') OVER (PARTITION BY engine_id ORDER BY sent_at) AS previous_status,
           sent_at AS alert_at, anomaly_count
    FROM timeline QUALIFY new_status <> previous_status AND isfinite(alert_at)
"""


def stream_label_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings per label in 15-minute tumbling windows on ``sent_at``."""
    messages_df, output_path, config = _prepare_stream(spark, data_dir, "label-windows")
    windows.start_label_windows(messages_df, output_path, config).awaitTermination()
    return KeyedTable.open(spark, output_path).read()


STREAM_LABEL_WINDOWS_SQL = f"""
    WITH {sql.MESSAGES_CTE}
    SELECT time_bucket(INTERVAL 15 MINUTE, sent_at) AS window_start, label AS anomaly_status,
           count(*) AS reading_count,
           max(temperature_sensor) FILTER (isfinite(temperature_sensor)) AS max_temperature
    FROM messages GROUP BY ALL
"""


def stream_overheat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hour sliding windows in which an engine sent three or more high-temperature readings."""
    messages_df, output_path, config = _prepare_stream(spark, data_dir, "overheating")
    windows.start_overheat_windows(messages_df, output_path, config).awaitTermination()
    return KeyedTable.open(spark, output_path).read()


STREAM_OVERHEAT_WINDOWS_SQL = f"""
    WITH {sql.MESSAGES_CTE}, placed AS (
        SELECT engine_id, temperature_sensor AS t,
               time_bucket(INTERVAL 15 MINUTE, sent_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM messages WHERE engine_id IS NOT NULL AND isfinite(temperature_sensor)
    )
    SELECT engine_id, window_start, count(*) FILTER (t > 643) AS hot_count, count(*) AS reading_count,
           avg(t) AS mean_temperature, max(t) AS max_temperature
    FROM placed GROUP BY ALL HAVING hot_count >= 3
"""


def stream_engine_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each engine's messages, starting a new session after a gap of more than 30 minutes."""
    messages_df, output_path, config = _prepare_stream(spark, data_dir, "sessions")
    windows.start_sessions(messages_df, output_path, config).awaitTermination()
    return windows.read_sessions(spark, output_path)


STREAM_ENGINE_SESSIONS_SQL = f"""
    WITH {sql.MESSAGES_CTE}, pauses AS (
        SELECT *, sent_at - lag(sent_at) OVER (PARTITION BY engine_id ORDER BY sent_at) AS pause
        FROM messages WHERE engine_id IS NOT NULL
    ), numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY engine_id ORDER BY sent_at)
                      AS session_no
        FROM pauses
    )
    SELECT engine_id, min(sent_at) AS session_start, max(sent_at) AS session_end, count(*) AS reading_count,
           {sql.ANOMALY_COUNT} AS anomaly_count, min(cycle) AS first_cycle, max(cycle) AS last_cycle
    FROM numbered GROUP BY engine_id, session_no
"""


def approx_flooding_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly heavy hitters: engines that send approximately 1% or more of all messages."""
    messages_df, output_path, config = _prepare_stream(spark, data_dir, "floods")
    windows.start_flood_detection(messages_df, output_path, config).awaitTermination()
    return windows.read_flooding_engines(spark, output_path)


def stream_heat_then_pressure_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pressure drops that occur within ten minutes after the same engine overheats."""
    messages_df, output_path, config = _prepare_stream(
        spark, data_dir, "compound-faults"
    )
    compound_faults.start_compound_fault_watch(
        messages_df, output_path, config
    ).awaitTermination()
    return KeyedTable.open(spark, output_path).read()


STREAM_HEAT_THEN_PRESSURE_DROP_SQL = f"""
    WITH {sql.MESSAGES_CTE}
    SELECT low.partition_id, low.log_offset, engine_id, low.sent_at, low.pressure_sensor,
           count(*) AS hot_count, max(hot.sent_at) AS last_hot_at
    FROM messages low JOIN messages hot USING (engine_id)
    WHERE isfinite(low.pressure_sensor) AND low.pressure_sensor < 553
      AND isfinite(hot.temperature_sensor) AND hot.temperature_sensor > 643
      AND hot.sent_at < low.sent_at AND hot.sent_at >= low.sent_at - INTERVAL 10 MINUTE
    GROUP BY ALL
"""


def stream_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose temperature deviates from the engine's historical baseline."""
    messages_df, output_path, config = _prepare_stream(spark, data_dir, "deviations")
    scoring.start_deviation_watch(
        messages_df, Dataset(spark, data_dir).silver, output_path, config
    ).awaitTermination()
    return read_table(spark, output_path, scoring.DEVIATIONS_SCHEMA, missing_ok=True)


STREAM_BASELINE_DEVIATION_SQL = f"""
    WITH {sql.FINITE_VALUES_CTE}, {sql.MESSAGES_CTE}, baselines AS (
        SELECT engine_id, regime, avg(value) AS baseline_mean, stddev_samp(value) AS deviation
        FROM finite_values WHERE sensor = 'temperature_sensor'
        GROUP BY ALL HAVING count(*) >= 20 AND count(DISTINCT value) > 1
    )
    SELECT partition_id, log_offset, engine_id, cycle, regime, temperature_sensor, baseline_mean,
           (temperature_sensor - baseline_mean) / deviation AS z_score
    FROM messages JOIN baselines USING (engine_id, regime)
    WHERE isfinite(temperature_sensor) AND abs(z_score) > 3
"""


def stream_remaining_life_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict remaining useful life for every message with a model trained on the source files."""
    dataset = Dataset(spark, data_dir)
    messages_df, output_path, config = _prepare_stream(spark, data_dir, "life-scores")
    records_df = scan_records(dataset.files, dataset.lines)
    scoring.start_life_scoring(
        messages_df, records_df, dataset.life_labels, output_path, config
    ).awaitTermination()
    return read_table(spark, output_path, scoring.LIFE_SCORES_SCHEMA)


def _prepare_stream(
    spark: SparkSession, data_dir: str, job_name: str
) -> tuple[DataFrame, str, StreamRun]:
    """Return a stream from the start of the topic, a new output path, and a config that stops once caught up."""
    workspace_path = new_workspace_path(spark, job_name)
    return (
        Dataset(spark, data_dir).topic.stream(),
        f"{workspace_path}/output",
        StreamRun.backlog(f"{workspace_path}/checkpoint"),
    )
