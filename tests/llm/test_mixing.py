"""Test that raked sampling probabilities and the resulting sample match every target marginal."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from spoolwatch.llm import queries, recipe
from spoolwatch.llm.mixing import Marginal, sample_mixture, text_profile
from spoolwatch.scaling.lookup import GROUP_ROWS_SETTING
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_documents_df, generate_text, with_conflicting_columns

SCHEMA = "doc_id BIGINT, source STRING, lang STRING, n_tokens DOUBLE"


def sum_weighted_tokens(df, column, weight_expr):
    return dict(
        df.groupBy(column).agg(expr(f"sum(n_tokens * {weight_expr})")).collect()
    )


def test_correlated_marginals_match_targets_in_expectation_and_in_sample(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "element_at(array('web', 'web', 'web', 'books', NULL), int(id % 5) + 1) AS source",
        "if(pmod(hash(id), 10) < 3 + id % 5, 'de', 'en') AS lang",
        "int(pmod(hash(id, 1), 3 + id % 2)) AS topic",
        "1 + id % 97 AS n_tokens",
    )
    targets = {
        "source": Marginal({"web": 2, "books": 1, None: 1, "absent": 5}),
        "lang": Marginal({"en": 0.7, "de": 0.3}),
        "topic": Marginal(),
    }
    shares = (
        {"web": 0.5, "books": 0.25, None: 0.25},
        {"en": 0.7, "de": 0.3},
        dict.fromkeys(range(4), 0.25),
    )
    mixture_df = sample_mixture(with_conflicting_columns(docs_df), targets, budget=0.3)
    token_budget = 0.3 * docs_df.agg(F.sum("n_tokens")).first()[0]
    for column, column_shares in zip(targets, shares):
        expected = {
            value: share * token_budget for value, share in column_shares.items()
        }
        assert sum_weighted_tokens(mixture_df, column, "probability") == pytest.approx(
            expected, rel=1e-4
        )
        assert sum_weighted_tokens(
            mixture_df, column, "int(selected)"
        ) == pytest.approx(expected, rel=0.05)


@pytest.mark.parametrize("group_rows", [100, 2], ids=["in memory", "by joins"])
def test_probabilities_match_hand_computed_values(spark, with_settings, group_rows):
    rows = [
        (1, "a", "x", 300.0),
        (2, "a", None, 100.0),
        (3, None, "x", 150.0),
        (4, None, None, 50.0),
    ]
    rows += [
        (5, "a", "x", None),
        (5, "a", "x", float("nan")),
        (None, "a", "x", -4.0),
        (6, "unlisted", "x", 0.0),
    ]
    rows += [(7, "unlisted", "x", 300.0), (8, "unlisted", None, 100.0)]
    targets = {"source": Marginal({"a": 1, None: 1}), "lang": Marginal()}
    with with_settings({GROUP_ROWS_SETTING: group_rows}):
        mixture_df = sample_mixture(
            make_df(spark, SCHEMA, rows).withColumn("selected", lit("mine")),
            targets,
            budget=0.12,
        )
    expected = [
        (1, 0.1),
        (2, 0.3),
        (3, 0.2),
        (4, 0.6),
        (5, 0.1),
        (5, 0.1),
        (None, 0.1),
        (6, 0.0),
        (7, 0.0),
        (8, 0.0),
    ]
    assert_same_rows(mixture_df.select("doc_id", "probability"), expected)
    assert mixture_df.dtypes[4:] == [("probability", "double"), ("selected", "boolean")]


def test_probability_is_capped_at_one_for_undersized_source(spark):
    docs_df = make_df(
        spark, SCHEMA, [(1, "large", "x", 990.0), (2, "small", "x", 10.0)]
    )
    mixture_df = sample_mixture(docs_df, {"source": Marginal()}, budget=0.198)
    assert_same_rows(mixture_df.select("doc_id", "probability"), [(1, 0.1), (2, 1.0)])


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    docs_df = spark.range(500).selectExpr(
        "id AS doc_id", "string(id % 3) AS source", "id AS n_tokens"
    )
    baseline_ids, repartitioned_ids, reseeded_ids = (
        {
            row.doc_id
            for row in sample_mixture(df, {"source": Marginal()}, budget=0.5, seed=seed)
            .filter("selected")
            .collect()
        }
        for df, seed in ((docs_df, 0), (docs_df.repartition(5), 0), (docs_df, 1))
    )
    assert baseline_ids == repartitioned_ids != reseeded_ids


def test_handles_empty_input_and_zero_tokens(spark):
    docs_df = make_df(spark, SCHEMA, [(1, "a", "x", 0.0)])
    assert_same_rows(
        sample_mixture(docs_df, {"source": Marginal()}, budget=0.4).select(
            "probability"
        ),
        [(0.4,)],
    )
    assert sample_mixture(
        docs_df.filter("doc_id < 0"), {"source": Marginal()}, budget=0.4
    ).isEmpty()


def test_profile_counts_all_words_and_ignores_their_order(spark):
    docs_df = make_documents_df(
        spark,
        {
            1: None,
            2: generate_text(1, 200_000),
            3: " ".join(sorted(generate_text(1, 200_000).upper().split())),
        },
    )
    empty, original, reordered = (
        row[1]
        for row in sorted(docs_df.select("doc_id", text_profile("text")).collect())
    )
    assert empty == (0, 0) and original == reordered and original.n_tokens == 200_000


def test_query_meets_production_targets(spark, sample_dir):
    mixture_df = queries.source_mix(spark, sample_dir)
    for column, marginal in recipe.MIX_TARGETS.items():
        token_counts = sum_weighted_tokens(mixture_df, column, "1")
        scale = (
            recipe.MIX_BUDGET
            * sum(token_counts.values())
            / sum(n**marginal.exponent for n in token_counts.values())
        )
        expected = {
            value: scale * n_tokens**marginal.exponent
            for value, n_tokens in token_counts.items()
        }
        assert sum_weighted_tokens(mixture_df, column, "probability") == pytest.approx(
            expected, rel=1e-4
        )
