"""Skew-resistant operators return the same results as their naive equivalents."""

from itertools import groupby
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, median, spark_partition_id

from spoolwatch.scaling.comoments import compute_comoments
from spoolwatch.scaling.iteration import IterationSpec, iterate_until_converged
from spoolwatch.scaling.lookup import (
    BROADCAST_BYTES_SETTING,
    GROUP_ROWS_SETTING,
    lookup_join,
)
from spoolwatch.scaling.neighbours import (
    generate_candidate_pairs,
    find_nearest_neighbours,
)
from spoolwatch.scaling.ordered import (
    find_consecutive_runs,
    with_lookback_columns,
    with_running_aggregates,
)
from spoolwatch.scaling.quantiles import compute_medians, compute_weighted_quantiles
from tests.builders import make_df
from tests.comparison import assert_same_rows, to_tuples
from tests.plan_metrics import sum_plan_metric

POSITIONS = sorted(
    {*range(-9, 9), *range(4000, 12400), 16383, 16384, 16390, 20479, 99_999}
    - {3, 4005, 12300}
)


def make_per_key_window():
    return Window.partitionBy("key").orderBy("position")


@pytest.fixture(scope="module")
def series(spark):
    rows = [
        (key, position, position * 7919 % 101)
        for key in (None, 1)
        for position in POSITIONS
    ]
    return make_df(spark, "key INT, position BIGINT, value BIGINT", rows)


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_carry_across_blocks(series, inclusive):
    aggregates = {"total": (F.sum, "value"), "lowest": (F.min, "nullif(value, 0)")}
    window = make_per_key_window().rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    expected = series.select(
        "*",
        *(
            agg_func(F.expr(expr)).over(window)
            for agg_func, expr in aggregates.values()
        ),
    )
    assert_same_rows(
        with_running_aggregates(
            series, ["key"], "position", aggregates, inclusive=inclusive
        ),
        expected,
    )


def test_lookback_includes_rows_from_earlier_blocks(series):
    def build_columns(window):
        return {
            "near": F.sum("value").over(window.rangeBetween(-7, 0)),
            "previous": lag("value").over(window),
        }

    result = with_lookback_columns(
        series, ["key"], "position", 7, build_columns, previous_row=True
    )
    assert_same_rows(result, series.withColumns(build_columns(make_per_key_window())))


@pytest.mark.parametrize("reach", [0, 9, 600])
def test_lookback_spans_gaps_and_drops_null_positions(spark, reach):
    def build_columns(window):
        return {
            "near": F.sum("value").over(window.rangeBetween(-reach, 0)),
            "previous": lag("value").over(window),
        }

    positions = [
        None,
        -9000,
        -1,
        0,
        2000,
        4086,
        4087,
        4096,
        4104,
        4105,
        8191,
        8200,
        8201,
        30_000,
        30_001,
        90_000,
    ]
    rows = [
        (key, position, value)
        for key in (None, 1)
        for value, position in enumerate(positions)
    ]
    rows = make_df(spark, "key INT, position BIGINT, value BIGINT", rows)
    result = with_lookback_columns(
        rows, ["key"], "position", reach, build_columns, previous_row=True
    )
    assert_same_rows(
        result,
        rows.dropna(subset="position").withColumns(
            build_columns(make_per_key_window())
        ),
    )


def test_consecutive_runs_are_merged_across_full_blocks(series):
    runs = [
        [p for _, p in run]
        for _, run in groupby(enumerate(POSITIONS), lambda pair: pair[1] - pair[0])
    ]
    expected = [
        (key, r[0], r[-1], len(r), max(p * 7919 % 101 for p in r))
        for key in (None, 1)
        for r in runs
    ]
    assert_same_rows(
        find_consecutive_runs(series, ["key"], "position", "value"), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize("limit", [0, 10**6])
def test_broadcast_and_salted_lookups_match_plain_join(
    spark, with_settings, limit, how
):
    df = spark.range(0, 500, 1, 7).selectExpr("nullif(id % 5, 4) AS key", "id")
    lookup_df = spark.range(3).selectExpr(
        "int(id) AS key", "struct(array('a', string(id)) AS names) AS extra"
    )
    with with_settings({BROADCAST_BYTES_SETTING: limit, GROUP_ROWS_SETTING: 30}):
        assert_same_rows(
            lookup_join(df, lookup_df, ["key"], how).collect(),
            df.join(lookup_df, "key", how).collect(),
        )


def test_salted_lookup_spreads_identical_rows_across_partitions(spark, with_settings):
    df = spark.range(0, 3200, 1, 32).selectExpr("0L AS key")
    with with_settings(
        {
            BROADCAST_BYTES_SETTING: 0,
            GROUP_ROWS_SETTING: 100,
            "spark.sql.adaptive.enabled": False,
        }
    ):
        joined = lookup_join(df, spark.range(1).toDF("key"), ["key"])
        assert (
            joined.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
            <= 1000
        )


@pytest.mark.parametrize(("hot_rows", "extra_copies"), [(90, 0), (1000, 9), (7000, 69)])
def test_salted_lookup_replicates_only_hot_keys_in_proportion_to_size(
    spark, with_settings, hot_rows, extra_copies
):
    df = spark.range(1, 500).union(spark.range(hot_rows).selectExpr("0L")).toDF("key")
    with with_settings(
        {
            BROADCAST_BYTES_SETTING: 0,
            GROUP_ROWS_SETTING: 100,
            "spark.sql.adaptive.enabled": False,
        }
    ):
        joined = lookup_join(df, spark.range(500).toDF("key"), ["key"])
        assert len(joined.collect()) == 499 + hot_rows
        assert sum_plan_metric(joined, "shuffleRecordsWritten") == (499 + hot_rows) + (
            500 + extra_copies
        )


def test_quantiles_match_numpy_at_any_magnitude(spark):
    rng = Random(2)
    pools = [
        [0.0],
        [-1e300, -1e-300, 0.0, 5e-324, 1e300],
        [642 + i * 1e-9 for i in range(50)],
        range(-20, 20),
    ]
    rows = [
        (key, float(rng.choice(pool)), rng.randint(1, 4))
        for key, pool in enumerate(pools)
        for _ in range(30)
    ]
    quantiles = {"least": 0.0, "low": 0.05, "middle": 0.5, "most": 1.0}
    result = compute_weighted_quantiles(
        make_df(spark, "key INT, value DOUBLE, count BIGINT", rows), ["key"], quantiles
    )
    groups = [
        [value for k, value, count in rows if k == key for _ in range(count)]
        for key in range(len(pools))
    ]
    assert_same_rows(
        result,
        [
            (k, len(g), *np.quantile(g, list(quantiles.values())))
            for k, g in enumerate(groups)
        ],
    )


def test_medians_match_builtin_for_small_and_large_groups(spark, with_settings):
    df = spark.range(400).selectExpr(
        "int(sqrt(id)) AS key", "sin(id) AS x", "double(id % 3) AS y"
    )
    with with_settings({GROUP_ROWS_SETTING: 20}):
        assert_same_rows(
            compute_medians(df, ["key"], ["x", "y"]),
            df.groupBy("key").agg(median("x"), median("y")),
        )


def test_iteration_runs_until_every_group_converges(spark):
    counter_spec = IterationSpec(
        start="struct(min(item.step) * 0D AS total, false AS settled)",
        terms={"steps": "item.step"},
        update="struct(state.total + sums.steps AS total, state.total + sums.steps >= 250 AS settled)",
    )
    df = make_df(
        spark, "name STRING, step INT", [(None, 1), ("quick", 100), ("quick", 100)]
    )
    assert_same_rows(
        iterate_until_converged(df, ["name"], counter_spec),
        [(None, 250.0), ("quick", 400.0)],
    )


def test_comoments_are_stable_at_large_offsets_and_use_pairwise_complete_rows(spark):
    rng = np.random.default_rng(4)
    values = pd.DataFrame(rng.normal(size=(600, 3)), columns=list("xyz")).mask(
        rng.random((600, 3)) < 0.2
    )
    rows = [
        (1, *(None if np.isnan(v) else v + 1e6 for v in row))
        for row in values.to_numpy()
    ]
    df = make_df(spark, "key BIGINT, x DOUBLE, y DOUBLE, z DOUBLE", rows).repartition(4)
    covariance_expr = "product * pow(2, exponent_a + exponent_b) / (n - 1)"
    result = compute_comoments(df, "key", list("xyz")).selectExpr(
        "a", "b", covariance_expr
    )
    assert_same_rows(
        result, [(a, b, values.cov().iat[a, b]) for a in range(3) for b in range(a, 3)]
    )


@pytest.mark.parametrize("group_rows", [50, 1000])
def test_nearest_neighbours_are_exact_with_duplicates_outliers_and_tiny_groups(
    spark, with_settings, group_rows
):
    rng = np.random.default_rng(6)
    samples = [
        rng.normal(size=(500, 2)),
        np.zeros((200, 2)),
        rng.normal(size=(50, 2)) * 1e-5,
        [[1e6, 0], [-40, 9]],
    ]
    groups = {0: np.vstack(samples), 1: rng.normal(size=(3, 2)), 2: np.ones((1, 2))}
    rows = [
        (group, idx, *vector)
        for group, vectors in groups.items()
        for idx, vector in enumerate(vectors.tolist())
    ]
    points = make_df(spark, "part INT, name INT, x DOUBLE, y DOUBLE", rows)
    with with_settings({GROUP_ROWS_SETTING: group_rows}):
        result = find_nearest_neighbours(
            points, "part", "name", ["x", "y"], count=4, resolution=0.01
        )
    expected = []
    for group, vectors in groups.items():
        for idx, vector in enumerate(vectors):
            ranked = sorted(
                (d, peer)
                for peer, d in enumerate(np.linalg.norm(vectors - vector, axis=1))
                if peer != idx
            )
            expected += [
                (group, idx, peer, d, rank)
                for rank, (d, peer) in enumerate(ranked[:4], start=1)
            ]
    assert_same_rows(to_tuples(result), expected)


def test_candidates_per_point_stay_bounded_as_input_grows_tenfold(spark):
    def count_candidates_per_point(size):
        points = spark.range(0, size, 1, 4).selectExpr(
            "0 AS part", "id", *(f"randn({n}) AS x{n}" for n in range(4))
        )
        return (
            generate_candidate_pairs(
                points, "part", "id", points.columns[2:], 5, 0.001
            ).count()
            / size
        )

    assert (
        count_candidates_per_point(20_000) < 1.2 * count_candidates_per_point(2000) < 30
    )


def test_outlier_candidates_are_bounded_and_include_nearest_neighbours(
    spark, with_settings
):
    coordinate_exprs = (f"randn({n}) + IF(id = {n}, 900, 0) AS x{n}" for n in range(4))
    points = spark.range(0, 3000, 1, 4).selectExpr("0 AS part", "id", *coordinate_exprs)
    with with_settings({BROADCAST_BYTES_SETTING: 0}):
        pairs = (
            generate_candidate_pairs(points, "part", "id", points.columns[2:], 5, 0.001)
            .select("id", "peer")
            .toPandas()
        )
    assert pairs.groupby("id").size().max() < 100 and not pairs.duplicated().any()
    matrix = np.array([row[2:] for row in points.collect()])
    for outlier_id in range(4):
        nearest = np.argsort(np.linalg.norm(matrix - matrix[outlier_id], axis=1))[:6]
        assert set(nearest) <= set(pairs.peer[pairs.id == outlier_id])
