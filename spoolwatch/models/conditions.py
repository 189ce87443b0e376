"""Identify operating conditions by clustering the three operational settings."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest

from spoolwatch.functions.numbers import is_finite, regime
from spoolwatch.scaling.ranking import top_n
from spoolwatch.schemas import SETTING_COLUMNS
from spoolwatch.sources.storage import materialize, materialize_and_measure

Centre = Sequence[float]

# Points are rescaled to stay below 2 ** 950, so that their sums cannot overflow.
_MAX_EXPONENT = 950

# MLlib squares its input, so coordinates are clipped to this magnitude. This only affects the initial centres.
_MAX_INITIAL_MAGNITUDE = 1e140

_CENTRE_COLUMNS = [f"centre_{number}" for number in range(1, len(SETTING_COLUMNS) + 1)]


def cluster_conditions(
    silver: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster the settings with k-means, capping ``num_clusters`` at the number of distinct settings.

    Duplicate settings are aggregated into one weighted point. MLlib initializes the centres; exact iterations
    then reseed any empty cluster and continue until the cluster assignments converge.
    """
    points = (
        silver.filter(is_finite(*SETTING_COLUMNS)).groupBy(*SETTING_COLUMNS).count()
    )
    points, distinct_count, max_magnitude = materialize_and_measure(
        points, count("*"), F.max(greatest(*map(F.abs, SETTING_COLUMNS)))
    )
    scale = 2.0 ** max(math.frexp(max_magnitude or 0)[1] - _MAX_EXPONENT, 0)
    points = points.withColumns(
        {setting: col(setting) / scale for setting in SETTING_COLUMNS}
    )
    centres = _initialize_centres(points, distinct_count, num_clusters, seed)
    seen_assignments = set()
    while True:
        summary = materialize(_summarise_clusters(points, centres))
        cluster_rows = summary.collect()
        centres = sorted(
            tuple(row[name] for name in _CENTRE_COLUMNS) for row in cluster_rows
        )
        assignment = frozenset(row.members for row in cluster_rows)
        if assignment in seen_assignments or not cluster_rows:
            break
        seen_assignments.add(assignment)
        if len(cluster_rows) < min(num_clusters, distinct_count):
            centres.append(max(row.farthest for row in cluster_rows)[1:])
    ranked = top_n(summary, _CENTRE_COLUMNS, num_clusters).withColumnRenamed(
        "rank_no", "cluster_no"
    )
    squared_error = (col("squared_error") * scale**2).alias("squared_error")
    return ranked.select(
        "cluster_no",
        *((col(c) * scale).alias(c) for c in _CENTRE_COLUMNS),
        "reading_count",
        squared_error,
    )


def _initialize_centres(
    points: DataFrame, distinct_count: int, num_clusters: int, seed: int
) -> list[Centre]:
    """Return MLlib's centres, or the per-regime means if MLlib converged to a worse local optimum."""
    if distinct_count <= num_clusters or num_clusters == 1:
        return points.select(*SETTING_COLUMNS).take(num_clusters) or [
            (0.0,) * len(SETTING_COLUMNS)
        ]
    clipped_settings = {
        s: expr(
            f"greatest(-{_MAX_INITIAL_MAGNITUDE}D, least({s}, {_MAX_INITIAL_MAGNITUDE}D))"
        )
        for s in SETTING_COLUMNS
    }
    points = points.withColumns(clipped_settings)
    vectors = VectorAssembler(
        inputCols=list(SETTING_COLUMNS), outputCol="features"
    ).transform(points)
    model = KMeans(
        k=num_clusters, weightCol="count", seed=seed, maxIter=200, tol=1e-9
    ).fit(vectors)
    squared_error = " + ".join(
        f"sum(count * {s} * {s}) - pow(sum(count * {s}), 2) / sum(count)"
        for s in SETTING_COLUMNS
    )
    regimes = (
        points.groupBy(regime())
        .agg(expr(f"{squared_error} AS error"), *_centre_aggregates())
        .take(num_clusters + 1)
    )
    if (
        len(regimes) <= num_clusters
        and 1.01 * sum(row.error for row in regimes) < model.summary.trainingCost
    ):
        return [row[2:] for row in regimes]
    return [centre.tolist() for centre in model.clusterCenters()]


def _centre_aggregates() -> list[Column]:
    means = (
        f"greatest(min({s}), least(max({s}), sum(count * {s}) / sum(count)))"
        for s in SETTING_COLUMNS
    )
    return [expr(mean).alias(name) for mean, name in zip(means, _CENTRE_COLUMNS)]


def _summarise_clusters(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Group points by nearest centre and return each cluster's mean, error, membership hash and farthest point."""
    offsets = (
        [f"{s} - {x}D" for s, x in zip(SETTING_COLUMNS, centre)] for centre in centres
    )
    distances = ("hypot(hypot({}, {}), {})".format(*offset) for offset in offsets)
    settings = ", ".join(SETTING_COLUMNS)
    return (
        points.selectExpr("*", f"array({', '.join(distances)}) AS errors")
        .selectExpr("*", "array_min(errors) AS error")
        .groupBy(expr("array_position(errors, error) AS nearest"))
        .agg(
            *_centre_aggregates(),
            expr("sum(count) AS reading_count"),
            expr("sum(count * error * error) AS squared_error"),
            expr(f"bit_xor(xxhash64({settings})) AS members"),
            expr(f"max(struct(error, {settings})) AS farthest"),
        )
    )
