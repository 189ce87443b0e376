"""Sensor drift analysis: linear degradation slopes and CUSUM drift onset detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, expr, flatten, isnotnull, lit

from spoolwatch.functions.cycle_sets import cycle_mask, cycle_word_index
from spoolwatch.functions.numbers import finite_or_null
from spoolwatch.operators.readings import HAS_KEY, with_valid_regime
from spoolwatch.operators.trends import SERIES_KEY
from spoolwatch.scaling.ordered import block_id_sql, preceding_blocks_window
from spoolwatch.schemas import MONITORED_SENSORS
from spoolwatch.sources.storage import materialize

# A baseline standard deviation at or below this indicates a frozen sensor and is not a usable noise estimate.
_FROZEN_STDDEV = 1e-6

_BLOCK_KEY = [*SERIES_KEY, "_block"]


def degradation_slopes(silver: DataFrame, min_cycles: int = 10) -> DataFrame:
    """Regress each sensor on cycle per series, keeping fits with at least ``min_cycles`` distinct cycles."""
    readings = with_valid_regime(silver.filter(HAS_KEY)).withColumns(
        {s: finite_or_null(s) for s in MONITORED_SENSORS}
    )
    cycle_counts = (
        readings.groupBy(*SERIES_KEY, cycle_word_index())
        .agg(*(cycle_mask(isnotnull(s)).alias(s) for s in MONITORED_SENSORS))
        .groupBy(*SERIES_KEY)
        .agg(
            expr(
                f"array({', '.join(f'sum(bit_count({s}))' for s in MONITORED_SENSORS)}) AS distinct_cycles"
            )
        )
    )
    fits = readings.groupBy(*SERIES_KEY).agg(
        expr(f"array({', '.join(map(_linear_fit_sql, MONITORED_SENSORS))}) AS fits")
    )
    return (
        fits.join(cycle_counts, list(SERIES_KEY))
        .selectExpr(
            *SERIES_KEY,
            "inline(arrays_zip(fits, distinct_cycles)) AS (fit, distinct_cycles)",
        )
        .filter(f"distinct_cycles >= {min_cycles}")
        .selectExpr(
            *SERIES_KEY,
            "fit.sensor",
            "fit.reading_count",
            "fit.latest_cycle",
            "fit.slope",
            "fit.mean_value + fit.slope * (fit.latest_cycle - fit.mean_cycle) AS fitted_latest",
        )
    )


def _linear_fit_sql(sensor: str) -> str:
    return f"""struct(
        '{sensor}' AS sensor, count({sensor}) AS reading_count, regr_slope({sensor}, cycle) AS slope,
        max(nvl2({sensor}, cycle, NULL)) AS latest_cycle, regr_avgx({sensor}, cycle) AS mean_cycle,
        avg({sensor}) AS mean_value
    )"""


def drift_onset(
    points: DataFrame,
    baseline_points: int = 20,
    slack: float = 0.5,
    threshold: float = 5.0,
) -> DataFrame:
    """Find the first cycle where each series' one-sided CUSUM exceeds ``threshold`` baseline standard deviations.

    After the baseline period, the CUSUM accumulates each point's excess over the baseline mean plus ``slack``
    standard deviations, and resets to zero whenever it goes negative. Blocks of points are summarised
    independently to derive each block's initial CUSUM, so all blocks can then be searched in parallel.
    """
    blocks = materialize(
        points.withColumn("_block", expr(block_id_sql("cycle")))
        .repartition(*_BLOCK_KEY)
        .groupBy(*_BLOCK_KEY)
        .agg(expr("sort_array(collect_list(struct(cycle, temperature))) AS points"))
        .selectExpr(
            *_BLOCK_KEY, "points.cycle AS cycles", "points.temperature AS temperatures"
        )
    )
    excess_sql = f"t -> t - baseline_mean - {slack}D * baseline_stddev"
    excesses = expr(
        f"transform(slice(temperatures, used + 1, size(temperatures)), {excess_sql})"
    )
    baselines = materialize(_baselines(blocks, baseline_points))
    block_excesses = blocks.join(baselines.hint("merge"), _BLOCK_KEY).withColumn(
        "excesses", excesses
    )
    # Once the threshold is crossed, the accumulator counts down from -1 and ends as the onset's negative array index.
    onset_sql = f"""
        aggregate(
            excesses, coalesce(entering, 0),
            (level, excess) -> CASE WHEN level < 0 THEN level - 1
                                    WHEN level + excess > {threshold}D * baseline_stddev THEN -1
                                    ELSE greatest(level + excess, 0) END,
            place -> IF(place < 0, element_at(cycles, int(place)), NULL))
    """
    return (
        block_excesses.join(
            _initial_block_cusums(block_excesses.filter("size < point_count")),
            _BLOCK_KEY,
            "left",
        )
        .groupBy(*SERIES_KEY, "point_count", "baseline_mean", "baseline_stddev")
        .agg(expr(f"min({onset_sql}) AS onset_cycle"))
    )


def _baselines(blocks: DataFrame, baseline_points: int) -> DataFrame:
    """Return each block's series baseline statistics and its number of points in that baseline (``used``)."""
    preceding_window = preceding_blocks_window(SERIES_KEY)
    series_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_squares_sql = "aggregate(head, 0D, (total, t) -> total + (t - baseline_mean) * (t - baseline_mean))"
    return (
        blocks.selectExpr(
            *_BLOCK_KEY,
            "size(cycles) AS size",
            f"slice(temperatures, 1, {baseline_points}) AS head",
        )
        .withColumns(
            {
                "before": F.sum("size").over(preceding_window),
                "point_count": F.sum("size").over(series_window),
            }
        )
        .filter(f"point_count > {baseline_points}")
        .withColumn(
            "used", expr(f"int(greatest({baseline_points} - coalesce(before, 0), 0))")
        )
        .withColumn("head", expr("IF(used > 0, slice(head, 1, used), NULL)"))
        .withColumn("head", flatten(collect_list("head").over(series_window)))
        .withColumn(
            "baseline_mean",
            expr(f"aggregate(head, 0D, (total, t) -> total + t) / {baseline_points}"),
        )
        .withColumn(
            "baseline_stddev", expr(f"sqrt({sum_squares_sql} / {baseline_points - 1})")
        )
        .filter(f"baseline_stddev > {_FROZEN_STDDEV}")
        .drop("head", "before")
    )


def _initial_block_cusums(block_excesses: DataFrame) -> DataFrame:
    """Compute the CUSUM value before each block's first point.

    A block maps an initial CUSUM ``s`` to ``max(s + gain, restarted)``, where ``restarted`` is its result when
    starting from zero. A block's initial CUSUM is therefore the maximum, over all preceding blocks, of
    ``restarted`` plus the gains of the blocks in between.
    """
    preceding_window = preceding_blocks_window(SERIES_KEY)
    return (
        block_excesses.selectExpr(
            *_BLOCK_KEY,
            "aggregate(excesses, 0D, (level, excess) -> level + excess) AS gain",
            "aggregate(excesses, 0D, (level, excess) -> greatest(level + excess, 0)) AS restarted",
        )
        .withColumn("gained", coalesce(F.sum("gain").over(preceding_window), lit(0)))
        .withColumn(
            "best", expr("max(restarted - (gained + gain))").over(preceding_window)
        )
        .selectExpr(*_BLOCK_KEY, "greatest(gained + best, 0) AS entering")
    )
