"""Permutation-based indexing: encode vectors by the order of their nearest pivots and rank them within a task."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Every task holds all pivots in memory: 8 MB at 64 dimensions.
MAX_PIVOTS = 2**14

# A pivot's position in a permutation must fit in one byte.
MAX_DEPTH = 255


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector, zero-padding shorter ones."""
    matrix = np.zeros((len(vectors), dimensions))
    mask = np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[mask] = pc.list_flatten(vectors).to_numpy()
    return matrix


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize nonzero vectors, rescaling them first to avoid overflow when squaring."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class Pivots:
    """Unit-length pivot vectors and the number of nearest pivots (``depth``) used to represent a vector."""

    vectors: np.ndarray
    depth: int

    @property
    def number_type(self) -> np.dtype:
        """The smallest dtype that can hold a pivot index."""
        return np.min_scalar_type(len(self.vectors) - 1)

    def orders(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's permutation: all pivot indices sorted by increasing angle."""
        cosines = (normalize_vectors(vectors) @ self.vectors.T).round(9)
        return np.argsort(-cosines, axis=1, kind="stable").astype(self.number_type)

    def footrules(self, queries: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Compute Spearman's footrule distance between permutations, with a row per query and a column per entry.

        The distance sums each pivot's absolute position difference, with positions capped at ``depth``. Weighting
        each pivot by ``depth - position``, this equals twice the weight that the two permutations do not share.
        """
        weights = np.arange(self.depth, 0, -1, dtype=np.uint8)
        query_weights = np.zeros((len(self.vectors), len(queries)), np.uint8)
        query_weights[queries[:, : self.depth], np.arange(len(queries))[:, None]] = (
            weights
        )
        overlap = np.zeros((len(entries), len(queries)), np.uint16)
        for pivots, weight in zip(entries.T, weights):
            # NumPy compares bytes several times faster against an array than against a scalar.
            overlap += np.minimum(
                query_weights.take(pivots, axis=0), np.full(overlap.shape, weight)
            )
        return self.depth * (self.depth + 1) - 2 * overlap.T.astype(np.int32)


def rerank(
    queries: np.ndarray,
    entries: np.ndarray,
    entry_ids: np.ndarray,
    candidate_mask: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, entry index and inner product of each query's top ``k`` candidates.

    Products are summed in component order, so identical vectors tie exactly. Ties are broken by the smaller id.
    """
    query_idx, entry_idx = np.nonzero(candidate_mask)
    scores = np.zeros(len(query_idx))
    for query_component, entry_component in zip(queries.T.copy(), entries.T.copy()):
        scores += query_component[query_idx] * entry_component[entry_idx]
    order = np.lexsort((entry_ids[entry_idx], -scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) < k]
    return query_idx[top_k], entry_idx[top_k], scores[top_k]
