"""A Bloom filter cascade: exact set membership for a known universe of keys, as one column expression.

The first level holds the member keys. The second holds the first level's false positives among the non-members,
the third holds the second level's false positives among the members, and so on until a level has none. A key is a
member if the first level to reject it is even-numbered (counting from one). The cascade grows with the member set,
but only logarithmically with the universe. It is built and probed using only built-in Spark functions.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    transform,
    when,
    xxhash64,
)

from spoolwatch.scaling.lookup import broadcast_or_salted_join, estimate_total_bytes
from spoolwatch.sources.storage import materialize_and_measure

# Size limit per level, since each is embedded in the query plan. Enough for about three million keys.
MAX_LEVEL_BYTES = 2**23

# Caps each level's false positive rate at 1 in 2 ** 6, which keeps the cascade shallow.
_MIN_HASHES = 6


class BloomFilterTooLargeError(ValueError):
    """The member keys require a Bloom filter that is too large to send to every task."""


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter: a bit array stored as 64-bit words, a hash function count and a per-level seed."""

    words: tuple[int, ...]
    hashes: int
    seed: int

    def accepts(self, key: Column) -> Column:
        """Return whether all of the key's bits are set."""
        # Spark constant-folds this into one array; a separate literal per word would overwhelm the optimizer.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        bits = _bit_positions(key, len(self.words), self.hashes, self.seed)
        return forall(
            bits, lambda bit: getbit(words[shiftright(bit, 6)], bit % 64) == 1
        )


@dataclass(frozen=True)
class BloomCascade:
    """An exact membership test for keys in the universe it was built from."""

    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Return whether the key is a member. Keys outside the universe may produce false positives."""
        is_member = when(key.isNull(), False)
        for depth, level in enumerate(self.levels):
            is_member = is_member.when(~level.accepts(key), depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def build_cascade(
    members: DataFrame, universe: DataFrame, *, max_level_bytes: int = MAX_LEVEL_BYTES
) -> BloomCascade:
    """Build a cascade that separates ``members`` from the rest of ``universe``. Each has a single string column.

    Null and duplicate keys are ignored. The universe is scanned twice, and only keys that pass the first level are
    shuffled. Raises :class:`BloomFilterTooLargeError` before collecting a level larger than ``max_level_bytes``.
    """
    members, universe = (keys.toDF("key").dropna() for keys in (members, universe))
    positives, positive_count, member_bytes = materialize_and_measure(
        members.distinct(), count("*"), estimate_total_bytes(members)
    )
    negatives = universe
    negative_count = universe.agg(approx_count_distinct("key")).first()[0]
    levels: list[BloomLevel] = []
    while positive_count:
        level = _build_level(
            positives, positive_count, negative_count, len(levels), max_level_bytes
        )
        false_positives = negatives.filter(level.accepts(col("key")))
        if not levels:
            false_positives = broadcast_or_salted_join(
                false_positives.distinct(),
                positives,
                member_bytes,
                ["key"],
                "left_anti",
            )
        levels.append(level)
        negatives = positives
        negative_count = positive_count
        positives, positive_count = materialize_and_measure(false_positives, count("*"))
    return BloomCascade(tuple(levels))


def _build_level(
    keys: DataFrame, key_count: int, negative_count: int, seed: int, max_bytes: int
) -> BloomLevel:
    """Build a Bloom filter over the keys, sized for at most ``key_count`` expected false positives."""
    num_hashes = max(
        _MIN_HASHES, math.ceil(math.log2(max(negative_count / key_count, 1)))
    )
    num_words = math.ceil(key_count * num_hashes / math.log(2) / 64)
    if 8 * num_words > max_bytes:
        raise BloomFilterTooLargeError(
            f"{key_count} keys need a filter of {8 * num_words} bytes; the limit is {max_bytes}"
        )
    bits = keys.select(
        explode(_bit_positions(col("key"), num_words, num_hashes, seed)).alias("bit")
    )
    words = dict(
        bits.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, bit % 64))"))
        .collect()
    )
    return BloomLevel(
        tuple(words.get(index, 0) for index in range(num_words)), num_hashes, seed
    )


def _bit_positions(key: Column, num_words: int, num_hashes: int, seed: int) -> Column:
    hash_indices = sequence(lit(1), lit(num_hashes))
    return transform(
        hash_indices,
        lambda i: pmod(xxhash64(lit(seed), i, key), lit(64 * num_words)).cast("int"),
    )
