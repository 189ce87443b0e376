"""Tests for the toxicity model, evaluated on held-out texts."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from spoolwatch.llm import queries
from spoolwatch.llm.subword_bag import (
    HASH_BITS,
    subword_bags,
    subword_means,
    subword_frequencies,
    build_word_char_mask,
)
from spoolwatch.llm.toxicity import drop_toxic, toxicity_score, train_toxicity
from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    read_column_by_id,
    make_document_table,
    make_documents_df,
    measure_peak_bytes,
    generate_text,
    write_input_tables,
)

# Placeholder insults for the synthetic test data.
TOXIC_WORDS = ("blockheaded", "nincompoop", "dunderhead")
LABEL_SCHEMA = "doc_id BIGINT, toxic INT"


def make_labelled_texts():
    texts = {
        n: f"{generate_text(n, 30)} {TOXIC_WORDS[n % 3] if n % 5 == 0 else ''} {generate_text(n + 5000, 20)}"
        for n in range(600)
    }
    return texts, {n: int(n % 5 == 0) for n in texts}


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labelled_texts()
    docs_df = make_documents_df(
        spark,
        [*texts.items(), (0, texts[0]), (None, "no id"), (700, None), (701, "unsure")],
    )
    edge_case_labels = [(None, 1), (0, 0), (700, 0), (701, None), (701, 7), (999, 1)]
    return train_toxicity(
        docs_df, make_df(spark, LABEL_SCHEMA, [*labels.items(), *edge_case_labels])
    )


def scores(spark, model, texts):
    scored_df = make_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", toxicity_score("text", model)
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_held_out_scores_meet_auc_recall_and_false_positive_targets(spark, sample_dir):
    labels = read_column_by_id(sample_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_id(sample_dir, "documents", "text")
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    clean_scores, toxic_scores = (
        np.array(
            [
                row.score
                for row in rows
                if row.held_out and labels.get(row.doc_id) == label
            ]
        )
        for label in (0, 1)
    )
    assert (
        (toxic_scores[:, None] > clean_scores).mean() > 0.85
        and (toxic_scores >= 0.3).mean() > 0.5
        and (clean_scores >= 0.3).mean() < 0.05
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    texts, labels = make_labelled_texts()
    flipped_labels = {
        doc_id: 1 - label if zlib.crc32(str(doc_id).encode()) % 4 == 2 else label
        for doc_id, label in labels.items()
    }
    label_tables = [
        pa.table({"doc_id": list(label_map), "toxic": list(label_map.values())})
        for label_map in (labels, flipped_labels)
    ]
    data_dirs = [
        write_input_tables(
            tmp_path_factory.mktemp("fold"),
            documents=make_document_table(texts),
            labels=table,
        )
        for table in label_tables
    ]
    assert_same_rows(
        *(queries.toxicity_scores(spark, data_dir) for data_dir in data_dirs)
    )


def test_detects_unseen_misspellings(spark, model):
    # The misspellings are intentional.
    words = "NINCOMPOOP!", "blockheadded", "dunderhed", "n1ncompoop", "hello"
    texts = [f"{generate_text(9000, 25)} {word}" for word in words]
    assert [score >= 0.3 for score in scores(spark, model, texts)] == [
        True,
        True,
        True,
        True,
        False,
    ]


def test_detects_rare_word_despite_large_toxic_vocabulary(spark):
    large_vocab_text = generate_text(7000, 1200)
    rare_word = TOXIC_WORDS[0]
    toxic_texts = [f"{large_vocab_text} {n}" for n in range(20)] + [
        f"{generate_text(n, 10)} {rare_word}" for n in range(8)
    ]
    texts = dict(
        enumerate([*toxic_texts, *(generate_text(n, 600) for n in range(100, 400))])
    )
    model = train_toxicity(
        make_documents_df(spark, texts),
        make_df(
            spark,
            LABEL_SCHEMA,
            [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in texts],
        ),
    )
    assert len(model.subwords) > 10_000
    clean_score, toxic_score = scores(
        spark,
        model,
        [generate_text(9003, 10), f"{generate_text(9003, 10)} {rare_word}"],
    )
    assert clean_score < 0.3 <= toxic_score


def test_texts_without_words_get_baseline_score_and_long_texts_are_not_truncated(
    spark, model
):
    long_text = generate_text(9001, 100_000)
    null_score, empty_score, punctuation_score, clean_score, toxic_suffix_score = (
        scores(
            spark,
            model,
            [None, "", "?! …", long_text, long_text + " dunderhead" * 4000],
        )
    )
    assert (
        null_score == empty_score == punctuation_score < 0.3
        and clean_score < 0.3 <= toxic_suffix_score
    )


def test_drop_toxic_preserves_clean_rows(spark, model):
    docs_df = make_documents_df(
        spark,
        [
            (1, "you dunderhead"),
            (2, generate_text(9002, 40)),
            (2, generate_text(9002, 40)),
            (None, None),
        ],
    )
    assert_same_rows(
        drop_toxic(docs_df, model).collect(),
        docs_df.filter("doc_id IS DISTINCT FROM 1").collect(),
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0)]], ids=["no labels", "only clean"]
)
def test_scores_stay_low_without_toxic_training_examples(spark, labels):
    docs_df = make_documents_df(spark, {1: "some words", 2: "others"})
    assert (
        max(
            scores(
                spark,
                train_toxicity(docs_df, make_df(spark, LABEL_SCHEMA, labels)),
                ["some", ""],
            )
        )
        <= 0.1 + 1e-9
    )


def test_subword_ngrams_are_independent_of_adjacent_words():
    word_char_mask = build_word_char_mask()
    texts = ["", "a", "Ab, abcde", "..."]
    batch_bags = subword_bags(texts, word_char_mask)
    assert batch_bags.counts.T.tolist() == [
        [0] * 5,
        [1, 0, 0, 0, 1],
        [7, 5, 3, 2, 2],
        [0] * 5,
    ]
    per_word_hashes = [
        subword_bags([word], word_char_mask).hashes for word in ("", "a", "ab", "abcde")
    ]
    assert sorted(batch_bags.hashes) == sorted(np.concatenate(per_word_hashes))


def test_chunked_subword_features_match_full_text():
    word_char_mask = build_word_char_mask()
    texts = [
        "",
        "Short one",
        (generate_text(1, 3000) + "\n") * 70 + "the énd",
        "?",
        "last",
    ]
    weights = np.random.default_rng(0).normal(size=2**HASH_BITS)
    full_bags = subword_bags(texts, word_char_mask)
    bag_sizes = np.maximum(full_bags.counts.sum(axis=0), 1)
    assert subword_means(texts, word_char_mask, weights) == pytest.approx(
        full_bags.sums(weights) / bag_sizes, abs=1e-12
    )
    packed_keys, counts = np.unique(
        full_bags.owners() << HASH_BITS | full_bags.hashes, return_counts=True
    )
    text_indices, hashes, frequencies = subword_frequencies(texts, word_char_mask)
    assert np.array_equal(
        text_indices << HASH_BITS | hashes, packed_keys
    ) and np.array_equal(frequencies, counts / bag_sizes[text_indices])
    assert [
        len(column) for column in subword_frequencies(["", ""], word_char_mask)
    ] == [0, 0, 0]


@pytest.mark.parametrize("unit", ["few words ", "noblankyet"])
def test_peak_memory_is_bounded_on_long_text(unit):
    word_char_mask = build_word_char_mask()
    weights = np.ones(2**HASH_BITS, np.float32)
    text = unit * 1_000_000
    assert (
        measure_peak_bytes(lambda: subword_means([text], word_char_mask, weights))
        < 200 * 2**20
    )
    assert (
        measure_peak_bytes(lambda: subword_frequencies([text], word_char_mask))
        < 200 * 2**20
    )
