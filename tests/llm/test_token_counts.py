"""Tests that chunked token counts match the reference tokenizers run on the full text."""

from random import Random

import pytest
import sentencepiece
import tokenizers

from spoolwatch.llm import queries
from spoolwatch.llm.token_counts import count_tokens
from spoolwatch.llm.vocabularies import tokenizer_factory, vocabulary_path
from tests.comparison import assert_same_rows
from tests.llm.corpora import read_column_by_id, make_documents_df, generate_text

PARAMETRIZE_VOCABULARIES = pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
FRAGMENTS = [" ", "  ", "\n", "\n\n", "\t", "'s", "'ll", "'", "the", "ing", "A"]
FRAGMENTS += ["é", "e\u0301", "İ", "漢字", "𝔘", "🙂", "▁"]
FRAGMENTS += [
    "<|endoftext|>",
    "<s>",
    "<0x0A>",
    "123",
    "...",
    "\x00",
    "\u3000",
    "\x85",
    "aaaaaaaaa",
    " " * 20,
]


def load_reference_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=vocabulary_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def generate_random_text(seed, num_fragments):
    """Generate synthetic text from fragments that exercise tokenizer edge cases."""
    return "".join(Random(seed).choices(FRAGMENTS, k=num_fragments))


def test_query_matches_reference_tokenizer(spark, sample_dir):
    encode = load_reference_encoder(queries.COUNTING_VOCABULARY)
    texts = read_column_by_id(sample_dir, "documents", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(token_ids := encode(text)),
            len(token_ids) > 4096,
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir).drop("n_chunks"), expected)


@PARAMETRIZE_VOCABULARIES
def test_chunked_counts_match_reference_tokenizer(spark, name):
    rows = [(n, generate_random_text(n, 40 * n)) for n in range(25)] + [
        (30, None),
        (31, generate_text(1, 30_000)),
        (32, "x" * 600),
    ]
    rows += [(33, generate_random_text(1, 900))] * 2 + [
        (33, generate_random_text(2, 900)),
        (None, generate_random_text(3, 900)),
        (34, "a"),
        (34, "a"),
    ]
    encode = load_reference_encoder(name)
    actual = count_tokens(
        make_documents_df(spark, rows),
        vocabulary_path(name),
        chunk_chars=500,
        overlap=100,
    ).collect()
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert max(row.n_chunks for row in actual) > 300


def test_overlap_grows_until_chunks_share_a_token_boundary(spark):
    texts = {
        1: generate_text(1, 2000),
        2: generate_text(1, 1000) + "a" * 700 + generate_text(2, 1000),
        3: "a" * 5001,
    }
    name = "piece_bpe_32k.model"
    result_df = count_tokens(
        make_documents_df(spark, texts),
        vocabulary_path(name),
        chunk_chars=500,
        overlap=100,
    )
    baseline, widened, unchunked = sorted(result_df.collect())
    assert [row.n_tokens for row in (baseline, widened, unchunked)] == [
        len(load_reference_encoder(name)(text)) for text in texts.values()
    ]
    assert (
        baseline.overlap == 100
        and widened.overlap > 100
        and widened.n_chunks > 1
        and unchunked.n_chunks == 1
    )


@PARAMETRIZE_VOCABULARIES
def test_splicing_at_any_shared_boundary_matches_full_encoding(name):
    tokenizer = tokenizer_factory(vocabulary_path(name))()
    encode = load_reference_encoder(name)
    boundary_count = 0
    for seed in range(120):
        text = generate_random_text(seed, 150)
        left = text[:330]
        right = text[130:]
        expected_ids = encode(text)
        assert tokenizer.encode([text])[0].tolist() == expected_ids
        ends, starts = (
            tokenizer.stable_boundaries(left)[1],
            tokenizer.stable_boundaries(right)[1],
        )
        left_ids, right_ids = encode(left), encode(right)
        for position in ends.keys() & {start + 130 for start in starts}:
            assert (
                left_ids[: ends[position]] + right_ids[starts[position - 130] :]
                == expected_ids
            )
            boundary_count += 1
    assert boundary_count > 1000


def test_long_whitespace_run_matches_reference_tokenizer():
    name = "byte_bpe_50k.json"
    text = " " * 1_100_000 + "x"
    assert tokenizer_factory(vocabulary_path(name))().encode([text])[
        0
    ].tolist() == load_reference_encoder(name)(text)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(
        make_documents_df(spark, []), vocabulary_path("piece_bpe_32k.model")
    ).isEmpty()
