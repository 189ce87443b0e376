"""Tests that processing long texts in chunks matches processing them in one pass."""

import xxhash

from spoolwatch.llm.texts import word_hashes
from tests.llm.corpora import measure_peak_bytes, generate_text


def test_word_hashes_are_independent_of_chunk_boundaries():
    text = f"{generate_text(1, 1000)} É\xa0B\x1cc\x0b\r\n" * 200
    assert word_hashes(text).tolist() == [
        xxhash.xxh3_64_intdigest(word) for word in text.encode().lower().split()
    ]
    assert word_hashes("").tolist() == word_hashes(" " * 2**20).tolist() == []


def test_word_hashes_limits_peak_memory_on_long_text():
    text = f"{generate_text(1, 1000)} " * 600
    assert measure_peak_bytes(lambda: word_hashes(text)) < 4 * len(text)
