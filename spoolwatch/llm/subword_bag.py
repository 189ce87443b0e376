"""A binary text classifier that feeds mean-pooled character n-gram embeddings to a linear softmax layer.

Each word is a bag of its 3- to 6-character n-grams, including word boundaries, plus the word itself. An unseen
misspelling shares most n-grams with the original word, so it gets a similar vector. Bags are additive, so long texts
are processed passage by passage with bounded working memory.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from spoolwatch.llm.learning import Adam, softmax
from spoolwatch.llm.texts import SLICE_BYTES, code_points, split_passages, slice_bounds

HASH_BITS = 22

_NGRAM_LENGTHS = range(3, 7)

# Hard limit for passages with no whitespace to split on. Splitting here breaks a word in two.
_MAX_PASSAGE_SIZE = 2 * SLICE_BYTES

# Adam step count and learning rates. A subword is a tiny fraction of its text, so embeddings must grow large to matter.
_STEPS = 300
_EMBEDDING_STEP = 2.0
_WEIGHT_STEP = 0.005
_BIAS_STEP = 0.03
_WEIGHT_DECAY = 1e-8


def build_word_char_mask() -> np.ndarray:
    """Build a word-character mask for the Basic Multilingual Plane. The last entry covers all higher code points."""
    mask = np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LMNS"
            for code_point in range(2**16)
        ]
    )
    mask[:128] = [chr(code_point).isalnum() for code_point in range(128)]
    mask[-1] = True
    return mask


@dataclass(frozen=True)
class SubwordBags:
    """Subword hashes of a batch, grouped by type (n-gram length or whole word), with counts per type and text."""

    hashes: np.ndarray
    counts: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Look up ``values`` by subword hash and sum them per text."""
        counts = self.counts.ravel()
        sums = np.zeros(len(counts))
        sums[counts > 0] = np.add.reduceat(
            values[self.hashes], (np.cumsum(counts) - counts)[counts > 0], dtype=float
        )
        return sums.reshape(self.counts.shape).sum(axis=0)

    def owners(self) -> np.ndarray:
        """Return the text index of each hash."""
        return np.repeat(
            np.tile(np.arange(self.counts.shape[1]), len(self.counts)),
            self.counts.ravel(),
        )


def subword_bags(texts: list[str], word_char_mask: np.ndarray) -> SubwordBags:
    """Hash the subwords of a batch of texts. ``word_char_mask`` comes from :func:`build_word_char_mask`."""
    texts = [text.lower() for text in texts]
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    characters = code_points(" " + " ".join(texts) + " " * _NGRAM_LENGTHS[-1])
    is_word_char = word_char_mask.take(characters, mode="clip")
    characters = characters * is_word_char + np.uint32(1)
    size = len(characters) - _NGRAM_LENGTHS[-1] + 1

    hashes = characters[:size] * np.uint32(0x01000193) + characters[1 : size + 1]
    is_valid = True
    groups = []
    for length in _NGRAM_LENGTHS:
        # An n-gram may start or end at a word boundary, but cannot cross one.
        is_valid = is_valid & is_word_char[length - 2 : size + length - 2]
        hashes = (
            hashes * np.uint32(0x01000193) + characters[length - 1 : size + length - 1]
        )
        starts = np.flatnonzero(is_valid)
        groups.append((starts, hashes[starts] * np.uint32(0x9E3779B1)))
    starts, trigrams = groups[0]
    word_offsets = np.flatnonzero(~is_word_char[starts])
    groups.append(
        (
            starts[word_offsets],
            np.add.reduceat(
                trigrams * (trigrams >> np.uint32(13)), word_offsets, dtype=np.uint32
            ),
        )
    )

    hashes = np.concatenate(
        [group_hashes >> np.uint32(32 - HASH_BITS) for _, group_hashes in groups],
        dtype=np.intp,
    )
    return SubwordBags(
        hashes,
        np.array([np.diff(starts.searchsorted(text_starts)) for starts, _ in groups]),
    )


def subword_means(
    texts: list[str], word_char_mask: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Look up ``values`` by subword hash and average them per text. Texts without words get 0."""
    sums, counts = np.zeros((2, len(texts)))
    for text_indices, bags in _passage_bags(texts, word_char_mask):
        np.add.at(sums, text_indices, bags.sums(values))
        np.add.at(counts, text_indices, bags.counts.sum(axis=0))
    return sums / np.maximum(counts, 1)


def subword_frequencies(
    texts: list[str], word_char_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and within-text relative frequency of each distinct (text, hash) pair, sorted."""
    keys = total_counts = np.zeros(0, np.int64)
    for text_indices, bags in _passage_bags(texts, word_char_mask):
        unique_keys, counts = np.unique(
            text_indices[bags.owners()] << HASH_BITS | bags.hashes, return_counts=True
        )
        if len(keys):
            unique_keys, inverse = np.unique(
                np.concatenate([keys, unique_keys]), return_inverse=True
            )
            counts = np.bincount(inverse, np.concatenate([total_counts, counts]))
        keys, total_counts = unique_keys, counts
    text_indices = keys >> HASH_BITS
    return (
        text_indices,
        keys & (2**HASH_BITS - 1),
        total_counts / np.bincount(text_indices, total_counts)[text_indices],
    )


def _passage_bags(
    texts: list[str], word_char_mask: np.ndarray
) -> Iterator[tuple[np.ndarray, SubwordBags]]:
    """Yield the source text indices and subword bags for each batch of passages."""
    chunks = [
        (text_index, passage[start : start + _MAX_PASSAGE_SIZE])
        for text_index, text in enumerate(texts)
        for passage in split_passages(text)
        for start in range(0, len(passage), _MAX_PASSAGE_SIZE)
    ]
    for start, end in slice_bounds(
        np.array([len(chunk) for _, chunk in chunks]), SLICE_BYTES
    ):
        text_indices, batch = zip(*chunks[start:end])
        yield np.array(text_indices), subword_bags(list(batch), word_char_mask)


@dataclass(frozen=True)
class SubwordModel:
    """An embedding for each hash in ``subwords``, and a linear layer that maps a text's mean embedding to two logits.

    Out-of-vocabulary subwords map to the zero vector.
    """

    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def margins(self) -> np.ndarray:
        """Return each hash's logit margin for class 1. The layer is linear, so it can be applied before pooling."""
        margins = np.zeros(2**HASH_BITS, np.float32)
        margins[self.subwords] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        return margins

    def scores(self, mean_margins: np.ndarray) -> np.ndarray:
        """Convert each text's mean subword margin to the softmax probability of class 1."""
        return np.exp(-np.logaddexp(0, self.bias[0] - self.bias[1] - mean_margins))


@dataclass(frozen=True)
class Examples:
    """Labelled texts as a sparse COO matrix of (text index, embedding row, relative frequency) entries."""

    labels: np.ndarray
    texts: np.ndarray
    rows: np.ndarray
    shares: np.ndarray


def fit_model(
    examples: Examples,
    subwords: np.ndarray,
    feature_scores: np.ndarray,
    embedding_dim: int,
) -> SubwordModel:
    """Jointly train the embeddings, linear layer and bias with Adam on the cross-entropy loss.

    ``feature_scores`` measures the evidence that each subword separates the classes. Subwords with lower scores get
    a lower learning rate and stronger weight decay, which keeps rare subwords from overfitting.
    """
    targets = np.eye(2)[examples.labels]
    confidence = (feature_scores / feature_scores.max(initial=1e-9))[:, None]
    embeddings = np.zeros((len(subwords), embedding_dim))
    weights = np.random.default_rng(0).normal(size=(embedding_dim, 2)) / np.sqrt(
        2 * embedding_dim
    )
    bias = np.log(targets.sum(axis=0) + [9.0, 1.0])
    optimizer = Adam(
        [
            (embeddings, _EMBEDDING_STEP * confidence),
            (weights, _WEIGHT_STEP),
            (bias, _BIAS_STEP),
        ]
    )

    def sparse_matvec(
        out_indices: np.ndarray,
        out_size: int,
        in_indices: np.ndarray,
        vector: np.ndarray,
    ) -> np.ndarray:
        return np.bincount(out_indices, examples.shares * vector[in_indices], out_size)

    # Only the logit difference matters and the two errors are equal and opposite, so one product covers both classes.
    text_indices = examples.texts.astype(np.intp, copy=False)
    row_indices = examples.rows.astype(np.intp, copy=False)
    for _ in range(_STEPS):
        margins = sparse_matvec(
            text_indices,
            len(targets),
            row_indices,
            embeddings @ (weights[:, 1] - weights[:, 0]),
        )
        errors = softmax(np.outer(margins, [0, 1]) + bias, axis=1) - targets
        subword_errors = np.outer(
            sparse_matvec(row_indices, len(subwords), text_indices, errors[:, 1]),
            [-1, 1],
        )
        decay = _WEIGHT_DECAY * embeddings / confidence**2
        optimizer.step(
            [
                subword_errors @ weights.T + decay,
                embeddings.T @ subword_errors,
                errors.sum(axis=0),
            ]
        )
    return SubwordModel(subwords, embeddings, weights, bias)
