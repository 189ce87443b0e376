"""Continuity checks on readings: cycle gaps, late arrivals, ingestion outages and stuck sensors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lag

from spoolwatch.functions.cycle_sets import (
    cycle_mask,
    cycle_word_index,
    decode_cycle_mask,
)
from spoolwatch.functions.numbers import finite_or_null
from spoolwatch.functions.times import MINUTE, micros_between
from spoolwatch.operators.readings import HAS_KEY
from spoolwatch.scaling.ordered import (
    find_consecutive_runs,
    with_lookback_columns,
    with_running_aggregates,
)
from spoolwatch.schemas import MONITORED_SENSORS, READING_KEY


def cycle_gaps(silver: DataFrame) -> DataFrame:
    """Return the ranges of missing cycles between each engine's minimum and maximum cycle."""
    bitmap_words = (
        silver.filter(HAS_KEY)
        .groupBy("engine_id", cycle_word_index())
        .agg(cycle_mask().alias("present"), expr("bigint(max(cycle)) AS highest"))
    )
    adjacent_pairs = "transform(cycles, (c, i) -> struct(coalesce(get(cycles, i - 1), previous) AS low, c AS high))"
    return (
        with_running_aggregates(
            bitmap_words,
            ["engine_id"],
            "word",
            {"previous": (F.max, "highest")},
            inclusive=False,
        )
        .filter("highest - previous IS DISTINCT FROM bit_count(present)")
        .withColumn("cycles", decode_cycle_mask("present"))
        .selectExpr("engine_id", f"inline({adjacent_pairs})")
        .filter("high - low > 1")
        .selectExpr(
            "engine_id",
            "int(low + 1) AS first_missing",
            "int(high - 1) AS last_missing",
            "high - low - 1 AS missing_count",
        )
    )


def late_readings(silver: DataFrame) -> DataFrame:
    """Return out-of-order cycles: those first ingested after a higher cycle of the same engine."""
    arrivals = (
        silver.filter(HAS_KEY)
        .groupBy(*READING_KEY)
        .agg(F.min("processed_at").alias("arrived_at"))
    )
    return (
        with_running_aggregates(
            arrivals,
            ["engine_id"],
            "-bigint(cycle)",
            {"overtaken_at": (F.min, "arrived_at")},
        )
        .filter("overtaken_at < arrived_at")
        .withColumn("delay_micros", micros_between("overtaken_at", "arrived_at"))
    )


def ingest_outages(silver: DataFrame, threshold_micros: int = 15 * MINUTE) -> DataFrame:
    """Return gaps between batches that exceed ``threshold_micros``, with the size of each catch-up batch."""
    batches = silver.groupBy(expr("processed_at AS resumed_at")).agg(
        count("*").alias("catch_up_readings")
    )
    previous_batch_agg = {"stopped_at": (F.max, "resumed_at")}
    return (
        with_running_aggregates(
            batches,
            [],
            "resumed_at",
            previous_batch_agg,
            inclusive=False,
            block="date(resumed_at)",
        )
        .withColumn("outage_micros", micros_between("stopped_at", "resumed_at"))
        .filter(f"outage_micros > {threshold_micros}")
        .select("stopped_at", "resumed_at", "outage_micros", "catch_up_readings")
    )


def stuck_sensors(silver: DataFrame, min_cycles: int = 5) -> DataFrame:
    """Return runs of consecutive cycles in which a sensor's value stayed constant.

    A single window compares all four sensors with the previous cycle, so only the few rows with repeated
    values need to be unpivoted and grouped into runs.
    """
    if min_cycles < 2:
        raise ValueError("it takes at least two cycles for a value to repeat")
    values = (
        silver.filter(HAS_KEY)
        .groupBy(*READING_KEY)
        .agg(*(F.max(finite_or_null(s)).alias(s) for s in MONITORED_SENSORS))
    )
    lagged = with_lookback_columns(
        values,
        ["engine_id"],
        "cycle",
        reach=1,
        columns=lambda window: {
            f"last_{c}": lag(c).over(window) for c in ("cycle", *MONITORED_SENSORS)
        },
    )
    stack_args = ", ".join(
        f"'{s}', IF({s} = last_{s}, {s}, NULL)" for s in MONITORED_SENSORS
    )
    repeated_values = (
        lagged.filter(
            f"last_cycle = cycle - 1L AND ({' OR '.join(f'{s} = last_{s}' for s in MONITORED_SENSORS)})"
        )
        .selectExpr(
            *READING_KEY,
            f"stack({len(MONITORED_SENSORS)}, {stack_args}) AS (sensor, stuck_value)",
        )
        .filter("stuck_value IS NOT NULL")
    )
    return (
        find_consecutive_runs(
            repeated_values, ["engine_id", "sensor"], "cycle", "stuck_value"
        )
        .selectExpr(
            "engine_id",
            "sensor",
            "run_start - 1 AS first_cycle",
            "run_end AS last_cycle",
            "run_length + 1 AS cycle_count",
            "stuck_value",
        )
        .filter(f"cycle_count >= {min_cycles}")
    )
