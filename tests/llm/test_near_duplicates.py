"""Test near-duplicate groups against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from spoolwatch.llm import near_duplicates as module
from spoolwatch.llm import queries
from spoolwatch.llm.components import connected_components
from spoolwatch.llm.minhash import MinHash
from spoolwatch.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from spoolwatch.scaling.lookup import BROADCAST_BYTES_SETTING, GROUP_ROWS_SETTING
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    read_column_by_id,
    make_documents_df,
    replace_words,
    generate_text,
)


def shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        roots = (
            {node: low if root == high else root for node, root in roots.items()}
            if low != high
            else roots
        )
    return roots


def deduplicate_brute_force(texts, threshold_pct):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}

    def meets_jaccard_threshold(left, right):
        overlap = (
            len(left & right)
            if 100 * min(len(left), len(right))
            >= threshold_pct * max(len(left), len(right))
            else 0
        )
        return overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    roots = find_component_roots(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
        ],
    )
    return [
        (doc_id, len(shingle_set), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingle_set in shingle_sets.items()
    ]


def test_query_matches_brute_force(spark, sample_dir):
    expected = deduplicate_brute_force(
        read_column_by_id(sample_dir, "documents", "text"), 85
    )
    assert_same_rows(queries.near_duplicate_components(spark, sample_dir), expected)


def test_handles_threshold_boundary_transitive_chains_and_extreme_lengths(spark):
    words = generate_text(1, 104).split()
    long_text = generate_text(2, 150_000)
    texts = {1: " ".join(words), 2: " ".join(words[:89]), 3: " ".join(words[16:])}
    texts |= {
        10: None,
        11: "",
        12: " \t\n",
        13: "A b",
        14: "a\x0bB\r\n",
        15: "a b c",
        16: "É",
        17: "é",
        18: "a\xa0b",
    }
    texts |= {
        20: long_text,
        21: replace_words(long_text, [7, 90_000], "x"),
        22: long_text[: len(long_text) // 2] + generate_text(3, 75_000),
    }
    chain_words = generate_text(4, 500).split()
    texts |= {
        100 + 37 * step % 41: " ".join(chain_words[6 * step : 6 * step + 120])
        for step in range(41)
    }
    actual = find_near_duplicates(
        make_documents_df(spark, texts), MinHash(85)
    ).collect()
    assert_same_rows(actual, deduplicate_brute_force(texts, 85))
    assert {(2, 85, 1, False), (3, 84, 3, True), (140, 116, 100, False)} <= set(
        map(tuple, actual)
    )


def test_small_blocks_preserve_components_of_partially_connected_duplicates(
    spark, with_settings
):
    rng, base_text = Random(5), generate_text(6, 150)
    variants = [
        replace_words(base_text, rng.sample(range(150), rng.randint(0, 4)), f"f{n}_")
        for n in range(90)
    ]
    texts = {
        n: replace_words(rng.choice(variants), rng.sample(range(150), n % 3), f"d{n}_")
        for n in range(240)
    }
    with with_settings({BROADCAST_BYTES_SETTING: 0, GROUP_ROWS_SETTING: 100}):
        result_df = find_near_duplicates(
            make_documents_df(spark, texts), MinHash(85), block_values=4000
        )
    assert_same_rows(result_df, deduplicate_brute_force(texts, 85))


@pytest.fixture
def tiled_rows(monkeypatch):
    """Record the input row count of each ``_merge_tiles`` pass, including replicated documents."""
    merge_tiles, counts = module._merge_tiles, []

    def merge_tiles_spy(tiles_df, *args):
        counts.append(tiles_df.count())
        return merge_tiles(tiles_df, *args)

    monkeypatch.setattr(module, "_merge_tiles", merge_tiles_spy)
    return counts


def test_avoids_all_pairs_comparison_for_near_duplicates_of_one_text(spark, tiled_rows):
    base_text = generate_text(7, 300)
    docs_df = make_documents_df(
        spark, {n: replace_words(base_text, [n % 300], f"d{n}_") for n in range(600)}
    )
    assert_same_rows(
        find_near_duplicates(docs_df, block_values=5000)
        .groupBy("component_id")
        .count(),
        [(0, 600)],
    )
    assert sum(tiled_rows) < 3 * 600


@pytest.mark.parametrize(
    "shortest_body", [14, 24], ids=["short pages are linked", "only copies are linked"]
)
def test_avoids_all_pairs_comparison_for_templated_pages(
    spark, tiled_rows, shortest_body
):
    template = generate_text(10, 204)
    texts = {
        n: f"{template} {generate_text(100 + n, shortest_body + n % 20)}"
        for n in range(600)
    }
    texts |= {1000 + n: replace_words(texts[n], [100], "x") for n in (19, 39, 59)}
    result_df = find_near_duplicates(
        make_documents_df(spark, texts), MinHash(85), block_values=5000
    )
    assert_same_rows(result_df, deduplicate_brute_force(texts, 85))
    assert tiled_rows[1] <= tiled_rows[0]


def test_finds_near_duplicate_when_different_texts_share_an_id(spark):
    template = generate_text(11, 204)
    pages = [(n, f"{template} {generate_text(100 + n, 30)}") for n in range(150)]
    rows = [
        *pages,
        (7, generate_text(12, 400)),
        (500, replace_words(pages[7][1], [100], "x")),
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, rows), MinHash(85), block_values=2000
    )
    assert_same_rows(
        result_df.filter("NOT kept").select("doc_id", "component_id"), [(500, 7)]
    )


def test_handles_duplicate_and_null_ids(spark):
    text_a = generate_text(8, 90)
    text_b = generate_text(9, 90)
    docs_df = make_documents_df(
        spark,
        [
            (1, text_a),
            (1, text_a),
            (2, text_a + " x"),
            (2, text_b),
            (3, text_b),
            (None, text_a),
            (4, None),
        ],
    )
    expected = [
        (1, 1, True),
        (1, 1, True),
        (2, 1, False),
        (2, 1, False),
        (3, 1, False),
        (None, None, True),
    ]
    assert_same_rows(
        find_near_duplicates(docs_df).drop("n_shingles"), [*expected, (4, 4, True)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, text_a), (None, text_a), (4, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_minhash_collisions_follow_binomial_distribution():
    minhash = MinHash(85)
    word_lists = [generate_text(seed, 104).split() for seed in range(1500)]
    full, truncated = (
        minhash.signatures(
            [minhash.shingles(" ".join(words[:end])) for words in word_lists]
        )
        for end in (104, 89)
    )
    collisions = (full == truncated).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.85, abs=0.4)
    assert collisions.std() == pytest.approx(np.sqrt(128 * 0.85 * 0.15), rel=0.1)
    assert collisions.min() >= minhash.min_collisions()


def test_connected_components_handles_long_paths_stars_and_self_loops(spark):
    rng = Random(3)
    path = rng.sample(range(400), 400)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (800, 800),
        (801, 802),
        (802, 801),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)
    ]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        make_df(spark, "a BIGINT, b BIGINT", [*edges, (None, 3)])
    )
    assert_same_rows(
        result_df, [(node, root) for node, root in roots.items() if node != root]
    )
