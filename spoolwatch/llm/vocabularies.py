"""A common interface for tokenizers loaded from vocabulary files.

The file is read on the driver and serialised with the tasks. No special tokens are added, nothing is truncated or
padded, and special-token strings inside a text follow the default behaviour of the tokenizer's library.
"""

import json
import os
from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import Protocol

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

# Pre-tokenization pattern that byte-level BPE uses to split a text into words before merging.
_BYTE_LEVEL_WORDS = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Number of characters at each end of a chunk that may tokenize differently because they are part of a special token
# or of a sequence that normalisation rewrites.
_CHUNK_MARGIN = 32


class Tokenizer(Protocol):
    """The tokenizer interface required by the operators."""

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Return the token ids of each text."""

    def stable_boundaries(self, chunk: str) -> tuple[int, dict[int, int]]:
        """Return the chunk's token count and a map from each stable character position to the preceding token count.

        If two overlapping chunks both report a position, the first chunk's tokens before it followed by the second
        chunk's tokens after it equal the encoding of the combined text.
        """


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenizer_factory(path: str) -> Callable[[], Tokenizer]:
    """Read a ``.model`` (sentencepiece) or ``.json`` (tokenizers) file and return a factory to call in each task."""
    if path.endswith(".model"):
        return partial(PieceTokenizer, Path(path).read_bytes())
    if path.endswith(".json"):
        description = Path(path).read_text(encoding="utf-8")
        return partial(WordTokenizer, description, _merge_ranks(description))
    raise ValueError(f"{path} is neither a .model nor a .json vocabulary")


class PieceTokenizer:
    """Wraps a ``sentencepiece`` model, which applies merges across the whole text."""

    def __init__(self, model: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._joinable: set[str] = set()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        return self._model.encode_as_numpy(texts, num_threads=1)

    def stable_boundaries(self, chunk: str) -> tuple[int, dict[int, int]]:
        """Return the token count and the boundaries between characters that are not adjacent in any vocabulary piece.

        No token can span such a boundary in any context, so the two sides are encoded independently. Unknown
        characters are excluded, because consecutive ones are merged into one token.
        """
        if not self._joinable:
            pieces = self._model.id_to_piece(list(range(len(self._model))))
            self._joinable = {
                piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)
            }
        encoded = self._model.encode_as_offset_mapping(chunk)
        unk_id = self._model.unk_id()
        boundaries = {}
        previous_char = ""
        for index, (token_id, piece, (start, end)) in enumerate(
            zip(*map(encoded.get, ("ids", "pieces", "offsets")))
        ):
            # A character's byte tokens have zero-width offsets, except the last one, which spans the character.
            is_byte = piece[0] == "<" and self._model.is_byte(token_id)
            first, last = (
                (chunk[start : start + 1], chunk[start:end][-1:])
                if is_byte
                else (piece[0], piece[-1])
            )
            if (
                previous_char
                and token_id != unk_id
                and previous_char + first not in self._joinable
            ):
                boundaries[start] = index
            previous_char = last if token_id != unk_id and end > start else ""
        return len(encoded["ids"]), _interior_boundaries(
            boundaries, chunk, _CHUNK_MARGIN
        )


class WordTokenizer:
    """Wraps a ``tokenizers`` model, which splits a text into words and encodes each independently."""

    def __init__(self, description: str, ranks: dict[bytes, int] | None) -> None:
        self._description = description
        self._loaded = None
        self._by_rank = None
        if ranks is not None:
            special_tokens = {
                token["content"]: token["id"]
                for token in json.loads(description)["added_tokens"]
            }
            self._by_rank = tiktoken.Encoding(
                "ranks",
                pat_str=_BYTE_LEVEL_WORDS,
                mergeable_ranks=ranks,
                special_tokens=special_tokens,
            )

    @property
    def _model(self) -> tokenizers.Tokenizer:
        if self._loaded is None:
            self._loaded = tokenizers.Tokenizer.from_str(self._description)
            self._loaded.no_truncation()
            self._loaded.no_padding()
        return self._loaded

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        return [self._encode(text) for text in texts]

    def _encode(self, text: str) -> np.ndarray:
        if self._by_rank is not None:
            try:
                return self._by_rank.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                # tiktoken's regex fails on about a million consecutive spaces; fall back to the slower library.
                pass
        return np.array(
            self._model.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def stable_boundaries(self, chunk: str) -> tuple[int, dict[int, int]]:
        """Return the token count and the boundaries at word starts.

        Words are split from left to right, so two chunks that start a word at the same position agree from there on,
        and no token spans two words.
        """
        encoded = self._model.encode(chunk, add_special_tokens=False)
        word_ids = encoded.word_ids
        offsets = encoded.offsets
        boundaries = {
            offsets[index][0]: index
            for index in range(1, len(word_ids))
            if word_ids[index] != word_ids[index - 1]
            and offsets[index][0] >= offsets[index - 1][1]
        }
        special_tokens = self._model.get_added_tokens_decoder().values()
        return len(word_ids), _interior_boundaries(
            boundaries,
            chunk,
            max([_CHUNK_MARGIN, *(2 * len(token.content) for token in special_tokens)]),
        )


def _interior_boundaries(
    boundaries: dict[int, int], chunk: str, margin: int
) -> dict[int, int]:
    return {
        position: count
        for position, count in boundaries.items()
        if margin <= position <= len(chunk) - margin
    }


def _merge_ranks(description: str) -> dict[bytes, int] | None:
    """Convert the vocabulary to ranks for tiktoken (six times as fast), or return None if the ids could differ.

    The ids are provably identical for plain byte-level BPE where ids follow merge order and every token encodes to
    itself: any two adjacent tokens that concatenate to another token are then exactly that token's merge pair.
    """
    config = json.loads(description)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        model.get("type") == "BPE"
        and config["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and len(config["added_tokens"]) <= 1
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_plain_bpe:
        return None
    # Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(0x100) if byte not in printable]
    byte_decoder = {byte: byte for byte in printable} | dict(
        enumerate(non_printable, start=0x100)
    )
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    bpe = tokenizers.Tokenizer.from_str(description).model
    if ids != sorted(set(ids)) or any(
        len(bpe.tokenize(token)) != 1 for token in [*map(chr, byte_decoder), *merged]
    ):
        return None
    tokens = [*map(chr, byte_decoder), *merged]
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
