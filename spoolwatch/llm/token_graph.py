"""The token graph (nodes, features and edges) that the tagger uses to label a batch of texts.

A token is a run of letters, combining marks, digits and underscores. Each token is a node, and its case is a feature.
Chain edges connect the parts of a compound, and adjacent tokens that both contain a capital or a digit. Other adjacent
tokens have no label transition penalty: entities usually end there, and it would accumulate against frequent entities.
Skip edges connect mentions of a word within a document, regardless of case or distance, and words that share a stem.
Each mention links to the previous and the first mention, which creates cycles but keeps the edge count linear.
"""

import unicodedata
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from spoolwatch.llm.texts import code_points, mix64

# Edge types, in the order of ``TokenGraph.edges``.
CHAIN_EDGES = ("after a blank", "after a joining mark")
SKIP_EDGES = ("same word", "same stem")

_LOWER = 1
_CASELESS = 2
_UPPER = 4
_DIGIT = 8
_COMBINING = 16
_JOINING_MARKS = "-./+"
_APOSTROPHES = "'’"
_SENTENCE_MARKS = ".!?\n"
_PUNCTUATION_KINDS = ":=", ".!?", ",;", "-/+"
_LENGTH_CLASSES, _PREFIX_CHARS = (2, 4, 6, 16), 4

# Number of leading characters that form a stem, and that identify a word together with its length.
_STEM_CHARS, _WORD_CHARS = 5, 12

# Base of the polynomial hash over a token's characters.
_BASE = np.uint64(0x100000001B3)
_PLACE_VALUES = _BASE ** np.arange(_WORD_CHARS, dtype=np.uint64)[::-1]

# If less than this fraction of a text's tokens contain a capital, lowercase carries no signal in that text.
_CASED_SHARE = 0.02


@dataclass(frozen=True)
class TokenGraph:
    """Per-token arrays: text index, span within the text, word id within the batch, and hashed features.

    ``adjoins`` is true if only a single space or joining mark separates a token from the previous one. ``links``
    holds all edges except same-word edges, which are derived from ``words``.
    """

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    adjoins: np.ndarray
    words: np.ndarray
    features: np.ndarray
    links: list[tuple[np.ndarray, np.ndarray]]

    @cached_property
    def edges(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """The two arrays of endpoint nodes for each edge type."""
        *chain_edges, stem_edges = self.links
        return [
            *chain_edges,
            _skip_edges(np.arange(len(self.words)), self.words),
            stem_edges,
        ]

    def of_words(self, word_mask: np.ndarray) -> "TokenGraph":
        """Return the subgraph of all mentions of the selected words. ``word_mask`` has one boolean per word."""
        node_mask = word_mask[self.words]
        nodes = np.flatnonzero(node_mask)
        new_ids = np.cumsum(node_mask) - 1
        links = []
        for left, right in self.links:
            edge_mask = node_mask[left] & node_mask[right]
            links.append((new_ids[left[edge_mask]], new_ids[right[edge_mask]]))
        return TokenGraph(
            texts=self.texts[nodes],
            starts=self.starts[nodes],
            ends=self.ends[nodes],
            adjoins=self.adjoins[nodes] & node_mask[nodes - 1],
            words=np.cumsum(word_mask)[self.words[nodes]] - 1,
            features=self.features.take(nodes, axis=1),
            links=links,
        )


class GraphBuilder:
    """Builds token graphs from Basic Multilingual Plane lookup tables; other characters act as token separators."""

    def __init__(self) -> None:
        characters = [chr(code_point) for code_point in range(2**16)]
        self._classes = np.array(
            [_classify_character(character) for character in characters], np.uint8
        )
        self._folded = np.array(
            [ord(character.lower()[0]) for character in characters], np.uint16
        )
        self._marks = np.zeros(len(characters), np.uint8)
        for bit, marks in enumerate(_PUNCTUATION_KINDS):
            self._marks[code_points(marks)] = 1 << bit

    def build(self, texts: list[str]) -> TokenGraph:
        """Build a single graph for the batch. Edges and features never cross text boundaries."""
        text_starts = np.cumsum([2, *(len(text) + 2 for text in texts)])
        characters = code_points("\n\n" + "\n\n".join(texts) + "\n" * _WORD_CHARS)
        classes = self._classes.take(characters, mode="clip")
        starts, ends = (np.flatnonzero(np.diff(classes > 0)) + 1).reshape(-1, 2).T
        text_ids = np.repeat(
            np.arange(len(texts)), np.diff(starts.searchsorted(text_starts))
        )
        class_bits = np.bitwise_or.reduceat(classes, starts) % _COMBINING
        lengths = ends - starts
        is_plain = class_bits < _UPPER
        prefix_hash, stem_hash, spelling_hash = self._spellings(
            characters, starts, lengths
        )
        has_previous = np.diff(text_ids, prepend=-1) == 0

        def lag(values: np.ndarray) -> np.ndarray:
            return np.roll(values, 1) * has_previous

        word_hash = _combine_hashes(spelling_hash, lengths)
        case_class = _token_case_classes(class_bits, text_ids)
        shape = _hash_feature(
            class_bits, np.searchsorted(_LENGTH_CLASSES, lengths, side="right")
        )
        previous_char = np.where(
            characters[starts - 1] == ord(" "),
            characters[starts - 2],
            characters[starts - 1],
        )
        # Without a capital or digit, only punctuation distinguishes "password: swordfish" from "password manager".
        context = _hash_feature(
            case_class, self._punctuation(characters, starts) * has_previous * is_plain
        )
        unigram_context = _hash_feature(context, lag(spelling_hash))
        bigram_context = _hash_feature(unigram_context, lag(lag(spelling_hash)))
        features = np.stack(
            [
                shape,
                _hash_feature(context, _is_any_of(previous_char, _SENTENCE_MARKS)),
                word_hash,
                _hash_feature(shape, prefix_hash * ~is_plain),
                unigram_context,
                bigram_context,
                _hash_feature(
                    case_class,
                    np.roll(spelling_hash * has_previous, -1),
                    characters[ends],
                ),
                # Propagate the left context to the second word of an uncapitalised name.
                _hash_feature(context, lag(unigram_context) * is_plain),
                _hash_feature(context, lag(bigram_context) * is_plain),
            ]
        )
        features += np.arange(len(features), dtype=np.uint64)[:, None]

        separators = characters[ends[:-1]] * (starts[1:] - ends[:-1] == 1)
        is_space, is_joiner, is_apostrophe = (
            _is_any_of(separators, marks)
            for marks in (" ", _JOINING_MARKS, _APOSTROPHES)
        )
        adjoins = np.zeros(len(starts), bool)
        adjoins[1:] = is_space | is_joiner | is_apostrophe
        chain_masks = is_space & ~is_plain[:-1] & ~is_plain[1:], is_joiner | (
            is_apostrophe & ~is_plain[1:]
        )
        keys, word_ids = np.unique(
            _combine_hashes(word_hash, text_ids), return_inverse=True
        )
        first_mentions = np.full(len(keys), len(word_ids))
        np.minimum.at(first_mentions, word_ids, np.arange(len(word_ids)))
        always_plain = np.bincount(word_ids, ~is_plain) == 0
        stem_nodes = np.sort(
            first_mentions[~always_plain & (lengths[first_mentions] >= _STEM_CHARS)]
        )
        # Plain words often share a stem with names ("martial", "Martinez"), so match on all but their last character.
        plain_nodes = first_mentions[
            always_plain & (lengths[first_mentions] > _STEM_CHARS)
        ]
        last_positions = lengths[plain_nodes] - 1
        last_chars = self._folded.take(
            characters[ends[plain_nodes] - 1], mode="clip"
        ) * (last_positions < _WORD_CHARS)
        truncated_hash = spelling_hash[plain_nodes] - last_chars * _PLACE_VALUES.take(
            last_positions, mode="clip"
        )
        lookup_keys = _combine_hashes(
            _combine_hashes(truncated_hash, last_positions), text_ids[plain_nodes]
        )
        key_indices = keys.searchsorted(lookup_keys)
        matched = keys.take(key_indices, mode="clip") == lookup_keys
        same_stem = _skip_edges(
            stem_nodes, _combine_hashes(stem_hash[stem_nodes], text_ids[stem_nodes])
        )
        stem_edges = tuple(
            map(
                np.concatenate,
                zip(
                    same_stem,
                    (first_mentions[key_indices[matched]], plain_nodes[matched]),
                ),
            )
        )
        links = [
            *((left, left + 1) for left in map(np.flatnonzero, chain_masks)),
            stem_edges,
        ]
        offsets = text_starts[text_ids]
        return TokenGraph(
            text_ids,
            starts - offsets,
            ends - offsets,
            adjoins,
            word_ids,
            features,
            links,
        )

    def _spellings(
        self, characters: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> list[np.ndarray]:
        """Return case-insensitive prefix, stem and word hashes for each token."""
        folded = self._folded.take(characters, mode="clip")
        hashes = np.zeros(len(starts), np.uint64)
        results = []
        for position in range(_WORD_CHARS):
            hashes = hashes * _BASE + folded[position:][starts] * (position < lengths)
            if position + 1 in (_PREFIX_CHARS, _STEM_CHARS, _WORD_CHARS):
                results.append(hashes)
        return results

    def _punctuation(self, characters: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a bitmask of the punctuation types between each token and the previous one."""
        marks = self._marks.take(characters, mode="clip")
        bits = np.zeros(len(starts) + 1, np.uint8)
        positions = np.flatnonzero(marks > 0)
        np.bitwise_or.at(bits, starts.searchsorted(positions), marks[positions])
        return bits[:-1]


def _classify_character(character: str) -> int:
    if character.isdigit():
        return _DIGIT
    if character.isupper():
        return _UPPER
    if character.islower() or character == "_":
        return _LOWER
    return (
        _CASELESS
        if character.isalpha()
        else _COMBINING * (unicodedata.category(character) in ("Mn", "Mc"))
    )


def _is_any_of(characters: np.ndarray, marks: str) -> np.ndarray:
    return np.logical_or.reduce([characters == ord(mark) for mark in marks])


def _token_case_classes(class_bits: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return each token's highest character class. Lowercase counts as caseless in texts with almost no capitals."""
    is_cased = np.bincount(
        text_ids, (class_bits & _UPPER) > 0
    ) >= _CASED_SHARE * np.bincount(text_ids)
    conditions = [
        class_bits >= _DIGIT,
        class_bits >= _UPPER,
        (class_bits >= _CASELESS) | ~is_cased[text_ids],
    ]
    return np.select(conditions, [_DIGIT, _UPPER, _CASELESS], _LOWER).astype(np.uint8)


def _combine_hashes(*parts: np.ndarray) -> np.ndarray:
    """Combine several arrays into one hash per element."""
    hashes = np.uint64(0)
    for part in parts:
        hashes = mix64(hashes + part.astype(np.uint64) + np.uint64(1))
    return hashes


def _hash_feature(*parts: np.ndarray) -> np.ndarray:
    """Hash a feature's values. Tokens have many features, so ``mix64`` runs once at the end instead of per value."""
    hashes = np.ones(len(parts[0]), np.uint64)
    for part in parts:
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += part.astype(np.uint64, copy=False)
    return mix64(hashes)


def _skip_edges(nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link each node to the previous node with the same key and, from the third occurrence on, also to the first."""
    order = np.argsort(keys, kind="stable")
    nodes, keys = nodes[order], keys[order]
    group_starts = keys.searchsorted(keys)
    from_second, from_third = (
        np.flatnonzero(np.arange(len(keys)) - group_starts >= rank) for rank in (1, 2)
    )
    return (
        nodes[np.concatenate([from_second - 1, group_starts[from_third]])],
        nodes[np.concatenate([from_second, from_third])],
    )
