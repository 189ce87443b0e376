"""Temperature trends. Series are keyed by engine and regime, because temperatures differ widely between regimes."""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    expr,
    first,
    greatest,
    lag,
    least,
    lit,
    row_number,
    struct,
)

from spoolwatch.functions.numbers import is_finite
from spoolwatch.operators.readings import HAS_KEY, with_valid_regime
from spoolwatch.scaling.lookup import lookup_join, split_by_group_size
from spoolwatch.scaling.ordered import (
    BLOCK_BITS,
    block_id_sql,
    preceding_blocks_window,
    with_lookback_columns,
)

SERIES_KEY = ("engine_id", "regime")

# Base-10 exponents of the smallest weight used within a block and of the point where a double underflows to zero.
_MIN_WEIGHT_EXPONENT = -150
_UNDERFLOW_EXPONENT = -324


def filter_temperature_readings(silver: DataFrame) -> DataFrame:
    """Return the readings that have an engine ID, a cycle and a finite temperature."""
    return silver.filter(HAS_KEY).filter(is_finite("temperature_sensor"))


def build_temperature_points(
    silver: DataFrame, *, in_blocks: bool = False
) -> DataFrame:
    """Return one point per series and cycle, with ``temperature`` averaged over the cycle's readings.

    With ``in_blocks``, the same points are partitioned and sorted by series and cycle block. This requires counting
    the readings first, but avoids another full shuffle in :func:`compute_rolling_stats`.
    """
    readings = with_valid_regime(filter_temperature_readings(silver))
    return (
        _average_by_cycle_in_blocks(readings)
        if in_blocks
        else _average_by_cycle(readings)
    )


def _average_by_cycle(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*SERIES_KEY, "cycle").agg(
        avg("temperature_sensor").alias("temperature")
    )


def _average_by_cycle_in_blocks(readings: DataFrame) -> DataFrame:
    """Repartition by block and average per cycle, pre-aggregating skewed blocks that are too large for one task."""
    block_id = expr(block_id_sql("cycle"))
    order_col = expr("bigint(cycle)")
    unskewed, skewed = split_by_group_size(
        readings.withColumn("_block", block_id), [*SERIES_KEY, "_block"]
    )
    temperatures = unskewed.selectExpr(
        *SERIES_KEY, "cycle", "temperature_sensor AS temperature"
    )
    if skewed is not None:
        temperatures = temperatures.unionByName(_average_by_cycle(skewed))
    block_window = Window.partitionBy(*SERIES_KEY, block_id).orderBy(order_col)
    cycle_mean = avg("temperature").over(block_window.rangeBetween(0, 0))
    # A window shares this sort with downstream windows; a groupBy would also hold a hash table of all points.
    return (
        temperatures.repartition(*SERIES_KEY, block_id)
        .sortWithinPartitions(*SERIES_KEY, block_id, order_col)
        .withColumns(
            {"temperature": cycle_mean, "cycle_before": lag("cycle").over(block_window)}
        )
        .filter("cycle_before IS DISTINCT FROM cycle")
        .drop("cycle_before")
    )


def compute_rolling_stats(points: DataFrame, window_cycles: int = 10) -> DataFrame:
    """Add the rolling count, mean and max over the last ``window_cycles``, and the change from the previous point."""

    def build_rolling_columns(series_window: WindowSpec) -> dict[str, Column]:
        rolling_window = series_window.rangeBetween(1 - window_cycles, 0)
        return {
            "window_count": count("*").over(rolling_window),
            "moving_mean": avg("temperature").over(rolling_window),
            "moving_max": F.max("temperature").over(rolling_window),
            "temperature_change": col("temperature")
            - lag("temperature").over(series_window),
        }

    return with_lookback_columns(
        points,
        SERIES_KEY,
        "cycle",
        window_cycles - 1,
        build_rolling_columns,
        previous_row=True,
    )


def interpolate_gaps(points: DataFrame, max_gap: int = 10) -> DataFrame:
    """Linearly interpolate gaps of up to ``max_gap`` cycles. Existing points are not returned."""

    def build_lag_columns(series_window: WindowSpec) -> dict[str, Column]:
        return {
            "cycle_before": lag("cycle").over(series_window),
            "start": lag("temperature").over(series_window),
        }

    return (
        with_lookback_columns(
            points, SERIES_KEY, "cycle", max_gap + 1, build_lag_columns
        )
        .withColumn("span", expr("bigint(cycle) - cycle_before"))
        .filter(f"span BETWEEN 2 AND {max_gap + 1}")
        .withColumn("step", expr("explode(sequence(1, int(span) - 1))"))
        .selectExpr(
            *SERIES_KEY,
            "cycle_before + step AS cycle",
            "cycle_before",
            "cycle AS cycle_after",
            "start + (temperature - start) * step / span AS temperature",
        )
    )


def downsample(silver: DataFrame, num_buckets: int = 50) -> DataFrame:
    """Aggregate each engine's temperatures into equal-width cycle buckets, preserving the min and max."""
    readings = filter_temperature_readings(silver)
    cycle_ranges = readings.groupBy("engine_id").agg(
        expr("bigint(min(cycle)) AS low"), expr("1L + max(cycle) - min(cycle) AS span")
    )
    return (
        lookup_join(readings, cycle_ranges, ["engine_id"])
        .groupBy(
            "engine_id",
            expr(f"int({num_buckets} * (cycle - low) div span) AS bucket_no"),
        )
        .agg(
            F.min("cycle").alias("first_cycle"),
            F.max("cycle").alias("last_cycle"),
            count("*").alias("reading_count"),
            F.min("temperature_sensor").alias("min_temperature"),
            avg("temperature_sensor").alias("mean_temperature"),
            F.max("temperature_sensor").alias("max_temperature"),
        )
    )


def with_ewma(points: DataFrame, alpha: float = 0.2) -> DataFrame:
    """Add the exponentially weighted moving average (EWMA) of the temperature as ``smoothed``.

    The recurrence ``alpha * temperature + (1 - alpha) * previous`` is linear, so within a block it is a running
    sum of geometrically weighted temperatures plus the block's decayed initial value.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie between 0 and 1")
    decay = 1 - alpha
    block_bits = min(
        BLOCK_BITS, int(math.log2(_MIN_WEIGHT_EXPONENT / math.log10(decay)))
    )
    block_size = 2**block_bits
    block_window = Window.partitionBy(*SERIES_KEY, "_block").orderBy("cycle")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    weighted = points.withColumn(
        "_block", expr(block_id_sql("cycle", block_bits))
    ).withColumn(
        "weight", exp((block_size - row_number().over(block_window)) * math.log(decay))
    )
    running_aggs = {
        "own": expr(f"sum({alpha}D * temperature * weight)").over(running_window),
        "low": least("low", F.min("temperature").over(running_window)),
        "high": greatest("high", F.max("temperature").over(running_window)),
    }
    # Clamping only corrects rounding error, so that a constant series stays exactly constant.
    smoothed_sql = f"greatest(low, least(high, (own + entering * {decay**block_size}D) / weight)) AS smoothed"
    return (
        weighted.join(
            _compute_block_initial_values(weighted, alpha, block_size).hint("merge"),
            [*SERIES_KEY, "_block"],
            "left",
        )
        .withColumns(running_aggs)
        .selectExpr(*SERIES_KEY, "cycle", "temperature", smoothed_sql)
    )


def _compute_block_initial_values(
    weighted: DataFrame, alpha: float, block_size: int
) -> DataFrame:
    """Compute the EWMA before each block's first point, and the min and max of all preceding points."""
    decay = 1 - alpha
    preceding_window = preceding_blocks_window(SERIES_KEY)
    # The weight underflows to exactly zero for blocks that start more than this many points back.
    max_lookback = math.ceil(_UNDERFLOW_EXPONENT / math.log10(decay)) + block_size
    lookback_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("before")
        .rangeBetween(-max_lookback, -1)
    )
    initial_value_sql = f"""
        aggregate(history, origin * pow({decay}D, before),
                  (total, block) -> total + block.own * pow({decay}D, before - block.before - block.size))
    """
    return (
        weighted.groupBy(*SERIES_KEY, "_block")
        .agg(
            expr("count(*) AS size"),
            expr(f"sum({alpha}D * temperature * weight) / max(weight) AS own"),
            expr("min_by(temperature, cycle) AS origin"),
            expr("min(temperature) AS low"),
            expr("max(temperature) AS high"),
        )
        .withColumns(
            {
                "before": coalesce(F.sum("size").over(preceding_window), lit(0)),
                "origin": coalesce(first("origin").over(preceding_window), "origin"),
                "low": F.min("low").over(preceding_window),
                "high": F.max("high").over(preceding_window),
            }
        )
        .withColumn(
            "history",
            collect_list(struct("own", "before", "size")).over(lookback_window),
        )
        .selectExpr(
            *SERIES_KEY, "_block", "low", "high", f"{initial_value_sql} AS entering"
        )
    )
