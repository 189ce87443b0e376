"""Detect a pressure drop shortly after overheating on the same engine.

A stream-stream join would produce every pair of overheating and pressure-drop events, and would lose late data.
Instead, both event types are stored, and each batch recomputes counts only for the time ranges it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from spoolwatch.functions.numbers import floor_to_multiple, is_finite
from spoolwatch.functions.times import MINUTE, epoch_micros, from_epoch_micros
from spoolwatch.operators.readings import HAS_ENGINE, decode_readings
from spoolwatch.policy import HIGH_TEMPERATURE, LOW_PRESSURE, Rule
from spoolwatch.scaling.lookup import broadcast_or_salted_join
from spoolwatch.scaling.ordered import block_id_sql, with_running_aggregates
from spoolwatch.schemas import MESSAGE_KEY
from spoolwatch.streaming.sinks import (
    StreamRun,
    cached,
    for_each_batch,
    init_keyed_output,
)

FAULT_WINDOW = 10 * MINUTE

_SCHEMA = """
    partition_id BIGINT, log_offset BIGINT, engine_id BIGINT, sent_at TIMESTAMP_NTZ, pressure_sensor DOUBLE,
    hot_count BIGINT, last_hot_at TIMESTAMP_NTZ
"""

# Each block spans 2**26 microseconds, about one minute.
_TIME_BLOCK_BITS = 26

# Estimated in-memory size of an (engine_id, slot, affected) row.
_SLOT_BYTES = 32


def extract_fault_events(
    readings: DataFrame,
    temperature_rule: Rule = HIGH_TEMPERATURE,
    pressure_rule: Rule = LOW_PRESSURE,
) -> DataFrame:
    """Return readings that show overheating, a pressure drop or both, with ``at`` in epoch microseconds."""
    events = readings.filter(HAS_ENGINE).select(
        *MESSAGE_KEY,
        "engine_id",
        epoch_micros("sent_at").alias("at"),
        "pressure_sensor",
        (is_finite(temperature_rule.sensor) & temperature_rule.matches()).alias(
            "is_hot"
        ),
        (is_finite(pressure_rule.sensor) & pressure_rule.matches()).alias("is_drop"),
    )
    return events.filter("is_hot OR is_drop")


def find_drops_after_heat(
    events: DataFrame, window_micros: int = FAULT_WINDOW
) -> DataFrame:
    """Return pressure drops that occur at most ``window_micros`` after an overheating event.

    Each row includes the count and latest timestamp of those events. An overheating event increments a
    running count just after it occurs and decrements it when it leaves the window.
    """
    deltas_sql = f"""filter(array(
        IF(is_hot, struct(at + 1 AS at, 1 AS change, at AS hot_at, false AS asked), NULL),
        IF(is_hot, struct(at + {window_micros + 1} AS at, -1 AS change, at AS hot_at, false AS asked), NULL),
        IF(is_drop, struct(at, 0 AS change, bigint(NULL) AS hot_at, true AS asked), NULL)
    ), mark -> mark IS NOT NULL)"""
    deltas = (
        events.selectExpr("engine_id", f"inline({deltas_sql})")
        .groupBy("engine_id", "at")
        .agg(
            expr("sum(change) AS change"),
            expr("max(hot_at) AS hot_at"),
            expr("any(asked) AS asked"),
        )
    )
    aggregates = {"hot_count": (F.sum, "change"), "last_hot": (F.max, "hot_at")}
    running_counts = with_running_aggregates(
        deltas,
        ["engine_id"],
        "at",
        aggregates,
        block=block_id_sql("at", _TIME_BLOCK_BITS),
    )
    # Both sides are shuffled only for this join, so AQE can split a partition skewed by many drops at one timestamp.
    return (
        events.filter("is_drop")
        .join(running_counts.filter("asked AND hot_count > 0"), ["engine_id", "at"])
        .select(
            *events.columns,
            "hot_count",
            from_epoch_micros("last_hot").alias("last_hot_at"),
        )
        .withColumn("sent_at", from_epoch_micros("at"))
    )


def start_compound_fault_watch(
    messages: DataFrame, path: str, config: StreamRun, window_micros: int = FAULT_WINDOW
) -> StreamingQuery:
    """Maintain a keyed table of pressure drops that occur at most ``window_micros`` after overheating."""
    spark = messages.sparkSession
    incoming_events = extract_fault_events(decode_readings(messages)).withColumn(
        "slot", floor_to_multiple("at", window_micros)
    )
    # Including the slot in the key lets filters on it be pushed down to every file of the table.
    events_table = init_keyed_output(
        spark,
        f"{config.checkpoint}/events",
        incoming_events.schema,
        ["slot", *MESSAGE_KEY],
        config,
    )
    faults_table = init_keyed_output(spark, path, _SCHEMA, MESSAGE_KEY, config)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            events_table.upsert(batch, batch_id + 1)
            if batch_id == 0:
                faults = find_drops_after_heat(batch, window_micros)
            else:
                nearby_events = _get_nearby_events(
                    events_table.read(batch_id + 1), batch, window_micros
                )
                faults = find_drops_after_heat(nearby_events, window_micros).filter(
                    "affected"
                )
            faults_table.upsert(faults, batch_id + 1)

    return for_each_batch(incoming_events, process_batch, config)


def _get_nearby_events(
    events: DataFrame, batch: DataFrame, window_micros: int
) -> DataFrame:
    """Return events in or next to the batch's time slots; ``affected`` flags those whose count may have changed.

    An event affects pressure drops in its own slot and the next. Recomputing those also requires the previous slot.
    """
    min_slot, max_slot, slot_count = batch.selectExpr(
        f"min(slot) - {window_micros}",
        f"max(slot) + {window_micros}",
        "count(DISTINCT engine_id, slot)",
    ).first()
    slots = (
        batch.selectExpr("engine_id", "slot", "explode(array(-1L, 0L, 1L)) AS step")
        .groupBy("engine_id", expr(f"slot + step * {window_micros} AS slot"))
        .agg(expr("max(step) >= 0 AS affected"))
    )
    events_in_range = events.filter(col("slot").between(min_slot, max_slot))
    return broadcast_or_salted_join(
        events_in_range,
        slots,
        3 * slot_count * _SLOT_BYTES,
        ["engine_id", "slot"],
        "inner",
    )
