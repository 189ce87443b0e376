"""Shingling, MinHash signatures, and in-memory posting list merging within a single task."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from spoolwatch.llm.texts import mix64, word_hashes

# A posting key stores its coordinate in the low byte. Minimum hashes have leading zeros, leaving room for the shift.
_COORDINATE_BITS = 8

# Number of shingles hashed under all permutations at once, sized to keep the working array in the CPU cache.
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and recall settings for near-duplicate detection.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``similarity_percent``. The false negative rate is below ``miss_rate`` for pairs exactly at the threshold, and
    much lower for more similar pairs.
    """

    similarity_percent: int = 80
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-6
    seed: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.similarity_percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "similarity_percent must be 1 to 100 and shingle_words positive"
            )
        if (
            not 0 < self.coordinates <= 2**_COORDINATE_BITS
            or self.min_collisions() < 1
        ):
            raise ValueError(
                "coordinates must be at most 256, and enough for this similarity and miss rate"
            )

    def min_collisions(self) -> int:
        """Return the number of coordinates a candidate pair must agree on, derived from the binomial CDF."""
        p = self.similarity_percent / 100
        n = self.coordinates
        cdf = 0.0
        for collisions in range(n):
            cdf += (
                math.comb(n, collisions) * p**collisions * (1 - p) ** (n - collisions)
            )
            if cdf > self.miss_rate:
                return collisions
        return n

    def shingles(self, text: str) -> np.ndarray:
        """Return the text's distinct shingles as sorted 64-bit hashes.

        Text with fewer than ``shingle_words`` words produces one shingle; text with no words produces none.
        """
        words = word_hashes(text)
        width = min(self.shingle_words, len(words))
        if not width:
            return words
        n_shingles = len(words) - width + 1
        hashes = np.full(n_shingles, width, np.uint64)
        for offset in range(width):
            hashes = (
                hashes * np.uint64(0x9E3779B97F4A7C15)
                + words[offset : offset + n_shingles]
            )
        hashes = np.sort(mix64(hashes))
        return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row of posting keys per set. Each key encodes a coordinate and the set's minimum hash for it."""
        coordinates = np.arange(self.coordinates, dtype=np.uint64)
        multipliers = mix64(coordinates + np.uint64((self.seed << 32) + 1))[
            :, None
        ] | np.uint64(1)
        min_hashes = np.full(
            (len(shingle_sets), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        for row, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    row,
                    (multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]).min(
                        axis=1
                    ),
                    out=row,
                )
        return (min_hashes << np.uint64(_COORDINATE_BITS) | coordinates).view(np.int64)

    def confirms(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two non-empty shingle sets meets the threshold."""
        overlap = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return 100 * overlap >= self.similarity_percent * (
            len(left) + len(right) - overlap
        )

    def spanning_links(
        self, sets: Sequence[np.ndarray], labels: np.ndarray, split: int
    ) -> Iterator[tuple[int, int]]:
        """Yield index pairs of matching sets that form a spanning forest of the similarity graph.

        ``labels`` holds component labels: sets with the same label are already connected. If ``split`` is nonzero,
        only ``sets[:split]`` is compared with ``sets[split:]``. Candidates come from prefix filtering: each set
        merges just enough of its shortest posting lists that any match must appear in one. The longer lists are
        skipped during the merge and probed only for the resulting candidates.
        """
        min_collisions = self.min_collisions()
        signatures = self.signatures(sets)
        labels = labels.copy()
        order = np.argsort(signatures, axis=None, kind="stable")
        keys = signatures.ravel()[order]
        postings = order // self.coordinates
        starts = keys.searchsorted(signatures)
        ends = keys.searchsorted(signatures, side="right")
        for probe in range(max(split, 1), len(sets)):
            lengths = ends[probe] - starts[probe]
            prefix, suffix = np.split(
                np.argsort(lengths), [self.coordinates - min_collisions + 1]
            )
            posting_lists = [
                postings[starts[probe, i] : ends[probe, i]]
                for i in prefix[lengths[prefix] > 1]
            ]
            if not posting_lists:
                continue
            prefix_hits = np.bincount(
                np.concatenate(posting_lists), minlength=len(sets)
            )
            candidates = np.flatnonzero(
                ((prefix_hits > 0) & (labels != labels[probe]))[: split or probe]
            )
            suffix_hits = (
                signatures[candidates][:, suffix] == signatures[probe, suffix]
            ).sum(axis=1)
            for candidate in candidates[
                prefix_hits[candidates] + suffix_hits >= min_collisions
            ]:
                if labels[candidate] != labels[probe] and self.confirms(
                    sets[probe], sets[candidate]
                ):
                    labels[labels == labels[probe]] = labels[candidate]
                    yield probe, int(candidate)
