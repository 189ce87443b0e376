"""A regime-independent wear score from all 21 sensors, ranging from about 0 for a new engine to 1 at failure."""

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import avg, expr

from spoolwatch.functions.numbers import regime
from spoolwatch.operators.readings import with_valid_regime
from spoolwatch.operators.records import TRAIN
from spoolwatch.operators.sensor_study import build_unit_histories
from spoolwatch.scaling.comoments import compute_comoments, compute_pooled_scatter
from spoolwatch.scaling.lookup import lookup_join
from spoolwatch.scaling.ordered import with_lookback_columns
from spoolwatch.schemas import SENSOR_COLUMNS, UNIT_KEY
from spoolwatch.sources.storage import materialize

# Wear is assumed to grow exponentially towards failure, by a factor of e over this many cycles.
WEAR_CYCLES = 30

# Column name and window size, in cycles, of each trailing mean of wear.
TRAILING_MEANS = {"wear_now": 5, "wear_recent": 15, "wear_long": 30}

# Clipping bounds for per-record wear, so that a single outlier cannot dominate a mean.
_LEAST_WEAR, _MOST_WEAR = -0.5, 1.5
_RIDGE = 1e-4


def wear_trends(records: DataFrame) -> DataFrame:
    """Return trailing means of wear (no lookahead) per unit and cycle, along with ``kind`` and ``last_cycle``.

    Wear is a linear function of each sensor's deviation from its regime mean, fitted on the train units.
    Missing sensor values are imputed with that mean; windows with no usable records have null means.
    """
    histories = build_unit_histories(records)
    target = expr(f"exp((cycle - double(last_cycle)) / {WEAR_CYCLES})")
    training = with_valid_regime(histories.filter(f"kind = '{TRAIN}'")).withColumn(
        "target", target
    )
    moments = materialize(
        compute_comoments(training, "regime", [*SENSOR_COLUMNS, "target"])
    )
    weights = _sensor_weights(compute_pooled_scatter(moments, len(SENSOR_COLUMNS) + 1))
    means = (
        moments.filter("a = b")
        .groupBy("regime")
        .agg(expr("sort_array(collect_list(struct(a, mean_a))).mean_a AS means"))
    )
    terms = (
        f"coalesce({w}D * ({s} - means[{i}]), 0)"
        for i, (s, w) in enumerate(zip(SENSOR_COLUMNS, weights))
        if w
    )
    wear = f"greatest({_LEAST_WEAR}, least({_MOST_WEAR}, {' + '.join([f'means[{len(SENSOR_COLUMNS)}]', *terms])}))"
    scored = lookup_join(
        histories.withColumn("regime", regime()), means, ["regime"], "left"
    ).selectExpr(
        *UNIT_KEY, "cycle", "kind", "last_cycle", f"nvl2(means, {wear}, NULL) AS wear"
    )
    return with_lookback_columns(
        scored, UNIT_KEY, "cycle", max(TRAILING_MEANS.values()) - 1, _trailing_means
    )


def health_index(records: DataFrame) -> DataFrame:
    """Compute a health index per unit and cycle that decreases from 1 for a new engine to 0 at failure.

    ``raw_index`` uses only the current cycle; ``health_index`` is smoothed over a short trailing window.
    """
    return wear_trends(records).selectExpr(
        *UNIT_KEY,
        "kind",
        "cycle",
        "1 - wear AS raw_index",
        "nvl2(wear_now, greatest(0, least(1, 1 - wear_now)), NULL) AS health_index",
    )


def _trailing_means(unit: WindowSpec) -> dict[str, Column]:
    return {
        name: avg("wear").over(unit.rangeBetween(1 - window_size, 0))
        for name, window_size in TRAILING_MEANS.items()
    }


def _sensor_weights(scatter: np.ndarray) -> list[float]:
    """Return ridge regression weights with the last column as the target; constant sensors get zero weight."""
    scales = np.sqrt(scatter.diagonal()[:-1])
    varying_idx = np.flatnonzero(scales > 0)
    correlation = scatter[np.ix_(varying_idx, varying_idx)] / np.outer(
        scales[varying_idx], scales[varying_idx]
    )
    target_comoments = scatter[varying_idx, -1] / scales[varying_idx]
    scaled_weights = np.linalg.solve(
        correlation.astype(float) + _RIDGE * np.eye(len(varying_idx)),
        target_comoments.astype(float),
    )
    weights = np.zeros(len(scales))
    weights[varying_idx] = scaled_weights / scales[varying_idx]
    return weights.tolist()
