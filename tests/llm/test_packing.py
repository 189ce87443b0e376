"""Test that sequence packing preserves every token, leaves no gaps and uses first-fit decreasing."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from spoolwatch.llm import queries
from spoolwatch.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    first_fit,
    pack_pieces,
)
from spoolwatch.llm.vocabularies import vocabulary_path
from tests.comparison import assert_same_rows
from tests.llm.corpora import read_column_by_id, make_documents_df, generate_text
from tests.llm.test_token_counts import generate_random_text, load_reference_encoder

VOCABULARY_NAME = "byte_bpe_50k.json"


def chunk_and_pack(docs_df, capacity, **options):
    return pack_pieces(
        tokenize_and_split(
            docs_df,
            vocabulary_path(VOCABULARY_NAME),
            capacity=capacity,
            end_id=1,
            **options,
        ),
        capacity,
    )


def sequence_lengths(chunks):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


def test_first_fit_matches_linear_scan():
    rng = Random(1)
    bin_loads = [0] * 700
    expected = []
    lengths = [rng.randint(1, 100) for _ in range(700)]
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 100)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert list(zip(*first_fit(lengths, 100))) == expected
    assert first_fit([], 5) == ([], []) and first_fit([5], 5) == ([0], [0])
    with pytest.raises(ValueError, match="exceeds"):
        first_fit([6], 5)


def test_query_packs_every_token_once_with_little_padding(spark, sample_dir):
    encode = load_reference_encoder(VOCABULARY_NAME)
    expected = []
    for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items():
        token_ids = np.array([*encode(text), 1], "<u4")
        doc_chunks = [
            (start, token_ids[start : start + 2048])
            for start in range(0, len(token_ids), 2048)
        ]
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids))
            for start, chunk in doc_chunks
        ]
    chunks = queries.packed_pieces(spark, sample_dir).collect()
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    lengths = sequence_lengths(chunks)
    assert max(lengths) <= 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(1, 40_000)),
        (None, "no id"),
        (4, "again"),
        (4, "again"),
        (4, "other"),
    ]
    rows += [(10 + n, generate_random_text(n, 9 * n)) for n in range(30)]
    chunks_df = chunk_and_pack(make_documents_df(spark, rows), 96, group_bytes=50_000)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(chunks_df, capacity=96, pad_id=7).collect()
    }
    token_ids = {
        sequence_id: np.frombuffer(row.ids, "<u4")
        for sequence_id, row in sequences.items()
    }
    unpacked_tokens = Counter(
        (chunk.doc_id, chunk.start + i, token)
        for chunk in chunks_df.collect()
        for i, token in enumerate(
            token_ids[chunk.sequence_id][chunk.offset :][: chunk.length]
        )
    )
    encode = load_reference_encoder(VOCABULARY_NAME)
    assert unpacked_tokens == Counter(
        (doc_id, i, token)
        for doc_id, text in rows
        for i, token in enumerate([*encode(text or ""), 1])
    )
    for row in sequences.values():
        assert (
            token_ids[row.sequence_id][row.n_tokens :].tolist() == [7] * row.n_padding
        )


@pytest.mark.parametrize(("documents_count", "padding"), [(4, 0), (5, 11)])
def test_pads_sequence_unless_length_is_power_of_two(spark, documents_count, padding):
    sequences_df = assemble_sequences(
        chunk_and_pack(
            make_documents_df(spark, dict.fromkeys(range(documents_count))), 16
        ),
        capacity=16,
    )
    expected = [(documents_count, padding, 4 * (documents_count + padding))]
    assert_same_rows(
        sequences_df.selectExpr("n_tokens", "n_padding", "length(ids)"), expected
    )


def test_distributes_duplicate_rows_across_groups_regardless_of_partitioning(spark):
    docs_df = make_documents_df(
        spark,
        [(1, generate_text(1, 12))] * 400
        + [(n, generate_text(n, n % 30)) for n in range(2, 200)],
    )
    chunks = chunk_and_pack(docs_df, 64, group_bytes=8000).collect()
    assert max(Counter(chunk.sequence_id >> 32 for chunk in chunks).values()) < 120
    assert_same_rows(
        chunk_and_pack(docs_df.repartition(3), 64, group_bytes=8000).collect(), chunks
    )


def test_empty_input_returns_no_rows(spark):
    assert chunk_and_pack(make_documents_df(spark, []), 8).isEmpty()
