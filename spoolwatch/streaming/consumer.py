"""Streaming ingestion into silver, from the topic (unfiltered, validated or deduplicated) or from files."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from spoolwatch.operators.readings import (
    HAS_KEY,
    decode_readings,
    rename_monitored_sensors,
    rejection_reason,
    to_silver,
)
from spoolwatch.operators.records import ID_STRIDE, engine_records
from spoolwatch.policy import DEFAULT_POLICY, HealthPolicy
from spoolwatch.schemas import MESSAGE_KEY, MONITORED_SENSORS, READING_KEY, TOPIC_SCHEMA
from spoolwatch.sources.tables import append_idempotent, require_appendable
from spoolwatch.sources.text_files import stream_lines
from spoolwatch.sources.topics import EARLIEST, LATEST, Topic
from spoolwatch.streaming.sinks import (
    StreamRun,
    append_batches_to_table,
    append_to_table,
    cached,
    for_each_batch,
    show_on_console,
)

QUARANTINE_SCHEMA = f"{TOPIC_SCHEMA}, reason STRING, engine_id BIGINT"

_LANES = 64


def subscribe(topic: Topic, config: StreamRun, starting: str = LATEST) -> DataFrame:
    """Stream the topic's messages. ``starting`` applies only to the first run; restarts resume from the checkpoint."""
    if starting not in (LATEST, EARLIEST):
        raise ValueError(
            f"starting must be {LATEST!r} or {EARLIEST!r}, not {starting!r}"
        )
    return topic.stream_from(starting, config.checkpoint)


def start_consumer(
    messages: DataFrame,
    silver_path: str,
    config: StreamRun,
    policy: HealthPolicy = DEFAULT_POLICY,
    keep: Sequence[str] = (),
) -> StreamingQuery:
    """Append one labelled reading per message to silver, with the message columns named in ``keep``.

    No messages are rejected: a malformed message becomes a reading with null fields, which no rule matches.
    """
    return append_to_table(
        to_silver(decode_readings(messages), policy, keep=keep), silver_path, config
    )


def start_fan_out(
    messages: DataFrame,
    silver_path: str,
    config: StreamRun,
    policy: HealthPolicy = DEFAULT_POLICY,
    monitor_path: str | None = None,
) -> list[StreamingQuery]:
    """Start independent queries that write to silver and to a monitoring sink (the console or a table)."""
    readings = to_silver(decode_readings(messages), policy)
    silver_query = append_to_table(readings, silver_path, config)
    if monitor_path is None:
        return [silver_query, show_on_console(readings, config.branch("monitor"))]
    return [
        silver_query,
        append_to_table(readings, monitor_path, config.branch("monitor")),
    ]


def start_validated_ingest(
    messages: DataFrame,
    silver_path: str,
    quarantine_path: str,
    config: StreamRun,
    policy: HealthPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Decode messages once, append valid ones to silver and quarantine the rest with their payload and reason."""
    validated = decode_readings(messages).withColumn("reason", rejection_reason())
    quarantine_columns = [*MESSAGE_KEY, "sent_at", "value", "reason"]
    readings = to_silver(
        validated.withColumn("value", expr("nvl2(reason, value, NULL)")),
        policy,
        keep=quarantine_columns,
    )
    require_appendable(readings, silver_path)
    require_appendable(readings.select(*quarantine_columns), quarantine_path)

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        batch_name = config.batch_name(batch.sparkSession, batch_id)
        with cached(batch):
            append_idempotent(
                batch.filter("reason IS NULL").drop(*quarantine_columns),
                silver_path,
                batch_name,
            )
            append_idempotent(
                batch.filter("reason IS NOT NULL").select(
                    *quarantine_columns, "engine_id"
                ),
                quarantine_path,
                batch_name,
            )

    return for_each_batch(readings, route_batch, config)


def start_deduplication(
    messages: DataFrame,
    silver_path: str,
    config: StreamRun,
    policy: HealthPolicy = DEFAULT_POLICY,
    now: datetime | None = None,
) -> StreamingQuery:
    """Append deduplicated readings to silver, regardless of how late a duplicate arrives.

    The deduplication key is the reading key plus the sensor values, so corrections are retained. Stateful
    deduplication runs in two stages. The first is salted by ``lane``, which spreads a retry storm across many
    tasks and reduces skew in the second.
    """
    salt_sql = f"pmod(xxhash64({', '.join(MESSAGE_KEY)}), {_LANES}) AS lane"
    readings = to_silver(
        decode_readings(messages).filter(HAS_KEY), policy, keep=[salt_sql], now=now
    )
    # State store keys are compared bytewise. Adding zero normalizes -0.0 to 0.0.
    readings = readings.withColumns(
        {sensor: expr(f"{sensor} + 0D") for sensor in MONITORED_SENSORS}
    )
    dedup_keys = [*READING_KEY, *MONITORED_SENSORS]
    deduplicated = (
        readings.dropDuplicates([*dedup_keys, "lane"])
        .drop("lane")
        .dropDuplicates(dedup_keys)
    )
    return append_batches_to_table(deduplicated, silver_path, config)


def start_file_ingest(
    manifest: DataFrame,
    source_dir: str,
    silver_path: str,
    config: StreamRun,
    policy: HealthPolicy = DEFAULT_POLICY,
    stride: int = ID_STRIDE,
) -> StreamingQuery:
    """Ingest each file listed in the manifest into silver once, with its ``file_id``, as it arrives in ``source_dir``."""
    records = engine_records(manifest, stream_lines(manifest, source_dir), stride)
    return append_to_table(
        to_silver(rename_monitored_sensors(records), policy, keep=["file_id"]),
        silver_path,
        config,
    )
