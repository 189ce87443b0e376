"""Event-time window aggregations, stored in keyed tables that late messages update.

By default there is no watermark, so every window stays in the state store. If the maximum delay is known,
pass it as ``lateness``, such as ``"2 days"``, to set a watermark that evicts older windows.
"""

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lag,
    timestamp_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from spoolwatch.functions.numbers import finite_or_null, is_finite
from spoolwatch.functions.times import epoch_micros, from_epoch_micros
from spoolwatch.operators.readings import HAS_ENGINE, decode_readings
from spoolwatch.policy import DEFAULT_POLICY, HIGH_TEMPERATURE, HealthPolicy, Rule
from spoolwatch.sources.keyed_table import KeyedTable
from spoolwatch.streaming.sinks import StreamRun, upsert_into_table

# Number of counters in each hourly top-k sketch. The estimation error is at most 0.09% of the hour's total.
_MAX_TRACKED_SENDERS = 3000
# This threshold reports every engine with a share above 1% and none below 0.5%.
FLOODING_SHARE_THRESHOLD = 0.0075


def start_label_windows(
    messages: DataFrame,
    path: str,
    config: StreamRun,
    policy: HealthPolicy = DEFAULT_POLICY,
    lateness: str | None = None,
) -> StreamingQuery:
    """Maintain the reading count and maximum temperature per label in 15-minute tumbling windows."""
    readings = decode_readings(messages).withColumn("anomaly_status", policy.label())
    counts = _group_by_window(readings, lateness, "15 minutes", "anomaly_status").agg(
        count("*").alias("reading_count"),
        F.max(finite_or_null("temperature_sensor")).alias("max_temperature"),
    )
    return upsert_into_table(
        _with_window_start(counts), path, ["window_start", "anomaly_status"], config
    )


def start_overheat_windows(
    messages: DataFrame,
    path: str,
    config: StreamRun,
    temperature_rule: Rule = HIGH_TEMPERATURE,
    min_hot_count: int = 3,
    lateness: str | None = None,
) -> StreamingQuery:
    """Maintain the one-hour windows, sliding every 15 minutes, in which an engine overheated repeatedly."""
    readings = (
        decode_readings(messages)
        .filter(HAS_ENGINE)
        .filter(is_finite("temperature_sensor"))
    )
    window_stats = _group_by_window(
        readings, lateness, "1 hour", "engine_id", slide="15 minutes"
    ).agg(
        count_if(temperature_rule.matches()).alias("hot_count"),
        count("*").alias("reading_count"),
        avg("temperature_sensor").alias("mean_temperature"),
        F.max("temperature_sensor").alias("max_temperature"),
    )
    keys = ["engine_id", "window_start"]
    overheat_windows = _with_window_start(
        window_stats.filter(f"hot_count >= {min_hot_count}")
    )
    return upsert_into_table(
        overheat_windows.select(*keys, *overheat_windows.drop(*keys).columns),
        path,
        keys,
        config,
    )


def start_sessions(
    messages: DataFrame,
    path: str,
    config: StreamRun,
    policy: HealthPolicy = DEFAULT_POLICY,
    gap_duration: str = "30 minutes",
    lateness: str | None = None,
) -> StreamingQuery:
    """Aggregate each engine's activity in tumbling windows of ``gap_duration``, the session inactivity timeout.

    A window cannot contain two sessions, so :func:`read_sessions` only has to merge adjacent windows. Unlike
    ``session_window``, this exposes open sessions, retains late messages and spreads a hot key across partitions.
    """
    readings = decode_readings(messages).filter(HAS_ENGINE)
    window_stats = _group_by_window(readings, lateness, gap_duration, "engine_id").agg(
        expr("min(sent_at) AS first_sent_at"),
        expr("max(sent_at) AS last_sent_at"),
        expr(f"max(sent_at) + INTERVAL {gap_duration} AS open_until"),
        expr("count(*) AS readings"),
        count_if(policy.is_anomaly()).alias("anomalies"),
        expr("min(cycle) AS first_cycle"),
        expr("max(cycle) AS last_cycle"),
    )
    return upsert_into_table(
        _with_window_start(window_stats), path, ["engine_id", "window_start"], config
    )


def read_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`start_sessions` as one row per engine and session."""
    engine_window = Window.partitionBy("engine_id").orderBy("window_start")
    return (
        KeyedTable.open(spark, path)
        .read()
        .withColumn(
            "after_pause", col("first_sent_at") > lag("open_until").over(engine_window)
        )
        .withColumn("session_no", count_if("after_pause").over(engine_window))
        .groupBy("engine_id", "session_no")
        .agg(
            expr("min(first_sent_at) AS session_start"),
            expr("max(last_sent_at) AS session_end"),
            expr("sum(readings) AS reading_count"),
            expr("sum(anomalies) AS anomaly_count"),
            expr("min(first_cycle) AS first_cycle"),
            expr("max(last_cycle) AS last_cycle"),
        )
        .drop("session_no")
    )


def start_flood_detection(
    messages: DataFrame, path: str, config: StreamRun, lateness: str | None = None
) -> StreamingQuery:
    """Track each hour's top engines by message count, using a sketch whose size is independent of fleet size."""
    top_k_sql = f"approx_top_k(engine_id, {int(1 / FLOODING_SHARE_THRESHOLD)}, {_MAX_TRACKED_SENDERS}) AS heaviest"
    readings = decode_readings(messages).filter(HAS_ENGINE)
    window_stats = _group_by_window(readings, lateness, "1 hour").agg(
        expr(top_k_sql), count("*").alias("window_total")
    )
    return upsert_into_table(
        _with_window_start(window_stats), path, ["window_start"], config
    )


def read_flooding_engines(spark: SparkSession, path: str) -> DataFrame:
    """Read the engines whose hourly message share meets the threshold from the output of :func:`start_flood_detection`."""
    return (
        KeyedTable.open(spark, path)
        .read()
        .selectExpr(
            "window_start",
            "inline(heaviest) AS (engine_id, estimated_count)",
            "window_total",
        )
        .filter(f"estimated_count >= {FLOODING_SHARE_THRESHOLD} * window_total")
    )


def _group_by_window(
    readings: DataFrame,
    lateness: str | None,
    duration: str,
    *keys: str,
    slide: str | None = None,
) -> GroupedData:
    # Watermarks require a TIMESTAMP column, not TIMESTAMP_NTZ.
    events = readings.withColumn(
        "event_time", timestamp_micros(epoch_micros("sent_at"))
    )
    if lateness is not None:
        events = events.withWatermark("event_time", lateness)
    return events.groupBy(window("event_time", duration, slide), *keys)


def _with_window_start(windows: DataFrame) -> DataFrame:
    start = from_epoch_micros("unix_micros(window.start)").alias("window_start")
    return windows.select(start, "*").drop("window")
