"""Per-regime sensor distributions: quantiles, outliers, normalization and control limits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, expr, lit

from spoolwatch.functions.numbers import (
    floor_to_multiple,
    finite_or_null,
    is_finite,
    regime,
)
from spoolwatch.operators.readings import with_valid_regime
from spoolwatch.operators.trends import filter_temperature_readings
from spoolwatch.scaling.iteration import IterationSpec, iterate_until_converged
from spoolwatch.scaling.lookup import lookup_join
from spoolwatch.scaling.quantiles import compute_weighted_quantiles
from spoolwatch.schemas import MONITORED_SENSORS, READING_KEY
from spoolwatch.sources.storage import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
SEA_LEVEL_REGIME = 0

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826

_GROUP_KEY = ["regime", "sensor"]


def _finite_values(silver: DataFrame) -> DataFrame:
    """Unpivot readings with a valid regime into one row per ``sensor`` with a finite ``value``."""
    values = with_valid_regime(silver).unpivot(
        [*READING_KEY, "regime"], list(MONITORED_SENSORS), "sensor", "value"
    )
    return values.filter(is_finite("value"))


def _value_counts(values: DataFrame) -> DataFrame:
    """Materialize exact value counts per regime and sensor, so that later passes need not rescan the readings."""
    return materialize(values.groupBy(*_GROUP_KEY, "value").count())


def temperature_bands(
    silver: DataFrame, band_cycles: int = 10, min_engines: int = 5
) -> DataFrame:
    """Compute the exact 5th, 50th and 95th temperature percentiles per regime and engine age band."""
    group_cols = ["regime", "age_band"]
    readings = with_valid_regime(filter_temperature_readings(silver)).withColumn(
        "age_band", floor_to_multiple("cycle", band_cycles)
    )
    engine_counts = readings.groupBy(*group_cols).agg(
        count_distinct("engine_id").alias("engine_count")
    )
    value_counts = (
        lookup_join(
            readings, engine_counts.filter(f"engine_count >= {min_engines}"), group_cols
        )
        .groupBy(*group_cols, "engine_count", expr("temperature_sensor AS value"))
        .count()
    )
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    bands = compute_weighted_quantiles(
        value_counts, [*group_cols, "engine_count"], quantiles
    )
    return bands.withColumnRenamed("value_count", "reading_count")


def approximate_quantiles(
    silver: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles per regime and sensor with mergeable sketches, to within ``rank_error`` in rank."""
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    sketches = (
        f"struct('{s}' AS sensor, count({s}) AS value_count,"
        f" approx_percentile({s}, array({probabilities}), {round(1 / rank_error)}) AS estimates)"
        for s in MONITORED_SENSORS
    )
    percentile_estimates = (
        f"arrays_zip(array({', '.join(map(str, percentiles))}), estimates)"
    )
    return (
        with_valid_regime(silver)
        .withColumns({s: finite_or_null(s) for s in MONITORED_SENSORS})
        .groupBy("regime")
        .agg(expr(f"array({', '.join(sketches)}) AS sketches"))
        .selectExpr("regime", "inline(sketches)")
        .selectExpr("*", f"inline({percentile_estimates}) AS (percentile_no, estimate)")
        .select(*_GROUP_KEY, "percentile_no", "value_count", "estimate")
    )


def regime_outliers(silver: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return values whose absolute robust z-score, from the regime's exact median and MAD, exceeds ``threshold``."""
    values = _finite_values(silver)
    value_counts = _value_counts(values)
    medians = compute_weighted_quantiles(
        value_counts, _GROUP_KEY, {"regime_median": 0.5}
    ).drop("value_count")
    abs_deviations = lookup_join(value_counts, medians, _GROUP_KEY).withColumn(
        "value", expr("abs(value - regime_median)")
    )
    robust_stats = compute_weighted_quantiles(
        abs_deviations, [*_GROUP_KEY, "regime_median"], {"mad": 0.5}
    ).filter("mad > 0")
    return (
        lookup_join(values, robust_stats, _GROUP_KEY)
        .selectExpr(
            *READING_KEY,
            *_GROUP_KEY,
            "value AS sensor_value",
            "regime_median",
            f"(value - regime_median) / ({_MAD_TO_STDDEV}D * mad) AS score",
        )
        .filter(f"abs(score) > {threshold}")
    )


def normalize_to_sea_level(silver: DataFrame) -> DataFrame | None:
    """Shift each sensor value by the difference between the sea-level median and its own regime's median.

    This makes thresholds calibrated at sea level apply in any regime. Readings without a regime are unchanged.
    Returns None if there are no sea-level readings.
    """
    medians = compute_weighted_quantiles(
        _value_counts(_finite_values(silver)), _GROUP_KEY, {"median": 0.5}
    )
    medians_by_regime = materialize(
        medians.groupBy("regime").pivot("sensor", list(MONITORED_SENSORS)).max("median")
    )
    sea_level_medians = medians_by_regime.filter(f"regime = {SEA_LEVEL_REGIME}").first()
    if sea_level_medians is None:
        return None
    shifts = medians_by_regime.select(
        "regime",
        *(
            (lit(sea_level_medians[s]) - col(s)).alias(f"{s}_shift")
            for s in MONITORED_SENSORS
        ),
    )
    # Round so that floating-point error cannot push a value that is exactly on a threshold across it.
    normalized_cols = {
        s: expr(f"IF({s}_shift != 0, round({s} + {s}_shift, 6), {s})")
        for s in MONITORED_SENSORS
    }
    readings = lookup_join(
        silver.withColumn("regime", regime()), shifts, ["regime"], "left"
    )
    return readings.withColumns(normalized_cols).select(*silver.columns)


def control_limits(silver: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute control limits per regime and sensor by iterative sigma clipping until no outliers remain."""
    margin = f"{num_stddevs}D * deviation"
    return iterate_until_converged(
        _value_counts(_finite_values(silver)),
        _GROUP_KEY,
        _sigma_clipping_iteration(num_stddevs),
    ).selectExpr(
        *_GROUP_KEY,
        "bigint(kept) AS kept_count",
        "total - bigint(kept) AS dropped_count",
        "centre",
        f"centre - {margin} AS lower_limit",
        f"centre + {margin} AS upper_limit",
    )


def _sigma_clipping_iteration(num_stddevs: float) -> IterationSpec:
    """Build a sigma-clipping iteration that narrows the bounds on each pass until no more values are dropped.

    Sums are centred on the previous mean. If dropping an outlier shifts the mean by more than one standard
    deviation, the variance would be imprecise, so that pass only updates the centre. The bounds are widened
    slightly to retain values that lie exactly on a limit.
    """
    weight = "IF(item.value BETWEEN state.low AND state.high, item.count, 0)"
    offset = "(item.value - state.centre)"
    shift = "try_divide(sums.offsets, sums.kept)"
    centre = f"(state.centre + {shift})"
    variance = f"greatest(try_divide(sums.squares, sums.kept) - {shift} * {shift}, 0)"
    stddev = f"(sqrt({variance}) * (1 + 1e-11))"
    is_precise = f"({shift} * {shift} <= {variance} OR {centre} = state.centre)"
    return IterationSpec(
        start="""struct(
            min(item.value) AS low, max(item.value) AS high, min(item.value) AS centre, 0D AS deviation,
            double(NULL) AS kept, sum(item.count) AS total, false AS settled)""",
        terms={
            "kept": weight,
            "offsets": f"{weight} * {offset}",
            "squares": f"{weight} * {offset} * {offset}",
        },
        update=f"""struct(
            greatest(state.low, IF({is_precise}, nanvl({centre} - {num_stddevs}D * {stddev}, NULL), NULL)) AS low,
            least(state.high, IF({is_precise}, {centre} + {num_stddevs}D * {stddev}, NULL)) AS high,
            {centre} AS centre, {stddev} AS deviation, IF({is_precise}, sums.kept, NULL) AS kept,
            state.total AS total, sums.kept = 0 OR sums.kept <=> state.kept AS settled)""",
    )
