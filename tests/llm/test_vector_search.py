"""Tests that compare the permutation index with brute-force nearest neighbour search."""

from collections import defaultdict

import numpy as np
import pytest

from spoolwatch.llm import queries
from spoolwatch.llm.permutations import Pivots, normalize_vectors
from spoolwatch.llm.vector_search import SearchSettings, nearest_vectors
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import read_column_by_id, with_conflicting_columns

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def validate_and_compute_recall(result_df, vectors, k=20):
    """Validate scores, ranks and tie-breaking, then return recall@k."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(result_df.collect()):
        neighbours_by_query[query_id].append((-score, vec_id))
        assert rank == len(neighbours_by_query[query_id])
    assert sorted(neighbours_by_query) == sorted(ids[ids % 20 == 0])
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        exact_ranking = sorted(
            (-score, vec_id)
            for score, vec_id in zip(scores.tolist(), ids.tolist())
            if vec_id != query_id
        )
        assert (
            len(neighbours) == k
            and neighbours == sorted(set(neighbours))
            and set(neighbours) <= set(exact_ranking)
        )
        hits += len(set(neighbours) & set(exact_ranking[:k]))
    return hits / (k * len(neighbours_by_query))


def test_query_meets_recall_target(spark, sample_dir):
    vectors = read_column_by_id(sample_dir, "embeddings", "embedding")
    assert (
        validate_and_compute_recall(
            queries.nearest_embeddings(spark, sample_dir), vectors
        )
        >= 0.9
    )


@pytest.mark.parametrize(
    "shape", ["even", "clustered", "unequal lengths", "a third alike"]
)
def test_recall_generalizes_beyond_trial_queries(spark, shape):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(3000, 24))
    if shape == "clustered":
        matrix += 4 * rng.normal(size=(30, 24))[rng.integers(30, size=3000)]
    elif shape == "unequal lengths":
        matrix *= rng.lognormal(sigma=1.5, size=(3000, 1))
    elif shape == "a third alike":
        matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = make_df(spark, SCHEMA, list(vectors.items()))
    settings = SearchSettings(pivots=64, depth=32, block_rows=300, trial_queries=50)
    assert (
        validate_and_compute_recall(
            nearest_vectors(
                vectors_df.filter("vec_id % 20 = 0"), vectors_df, 20, settings
            ),
            vectors,
        )
        >= 0.9
    )


def test_handles_few_candidates_ties_and_invalid_rows(spark):
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (5, [3.0]),
        (4, [1.0, 1.0]),
        (6, [-1e200, 0.0, 7.0]),
        (7, [1e-200, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows += [
        (20 * index, vector) for index, vector in enumerate(invalid_vectors, start=1)
    ] + [(None, [9.0, 9.0])]
    vectors_df = with_conflicting_columns(make_df(spark, SCHEMA, rows))
    result_df = nearest_vectors(vectors_df.filter("vec_id % 20 = 0"), vectors_df, 20)
    assert_same_rows(
        result_df,
        [(0, 1, 4, 3.0), (0, 2, 5, 3.0), (0, 3, 7, 1e-200), (0, 4, 6, -1e200)],
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]],
    ids=["empty", "only itself", "no query"],
)
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    vectors_df = make_df(spark, SCHEMA, rows)
    result_df = nearest_vectors(vectors_df.filter("vec_id % 20 = 0"), vectors_df, 20)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result_df.isEmpty()


def test_footrule_distance_sums_absolute_rank_differences():
    rng = np.random.default_rng(2)
    pivots = Pivots(normalize_vectors(rng.normal(size=(256, 8))), depth=200)
    permutations = pivots.orders(rng.normal(size=(30, 8)))
    ranks = np.minimum(np.argsort(permutations, axis=1), 200)
    assert (
        pivots.footrules(permutations[:7], permutations)
        == np.abs(ranks[:7, None] - ranks).sum(axis=2)
    ).all()


def test_pivot_count_scales_with_sqrt_of_corpus_size():
    assert [SearchSettings().pivot_count(10**power) for power in (1, 6, 8, 12)] == [
        256,
        1000,
        10_000,
        16_384,
    ]
    assert SearchSettings(pivots=64).pivot_count(10**8) == 64
    with pytest.raises(ValueError):
        SearchSettings(pivots=0)


def test_meets_recall_target_when_pivot_ids_exceed_one_byte(spark):
    rng = np.random.default_rng(3)
    matrix = (
        rng.normal(size=(3000, 16))
        + 4 * rng.normal(size=(60, 16))[rng.integers(60, size=3000)]
    )
    vectors = dict(enumerate(normalize_vectors(matrix).tolist()))
    vectors_df = make_df(spark, SCHEMA, list(vectors.items()))
    settings = SearchSettings(pivots=700, trial_queries=50)
    assert (
        validate_and_compute_recall(
            nearest_vectors(
                vectors_df.filter("vec_id % 20 = 0"), vectors_df, 20, settings
            ),
            vectors,
        )
        >= 0.9
    )
