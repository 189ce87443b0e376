"""Packing of documents into fixed-capacity training sequences using first-fit decreasing.

Each document is split into full-length chunks and a shorter final chunk. Documents are hash-partitioned into
bounded-size groups with the same length distribution, and each group is packed independently.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    inline_outer,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from spoolwatch.llm.rows import with_copy_index
from spoolwatch.llm.texts import TextFunction, map_texts, null_to_empty
from spoolwatch.llm.vocabularies import tokenizer_factory

# Token ids are stored as contiguous little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# The low bits of a sequence id hold its index within the group; the remaining high bits hold the group id.
_SEQUENCE_BITS = 32


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: str,
    *,
    capacity: int,
    end_id: int,
    group_bytes: int = 2**23,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids`` (binary) and ``pack_group``.

    ``end_id`` is appended to every document, so null or empty text produces a single one-token chunk. Duplicate rows
    and rows with a null id are treated as ordinary documents. Each group holds about ``group_bytes`` of text. Group
    assignment depends on the document and the seed, but not on input partitioning.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    make_tokenizer = tokenizer_factory(vocabulary)

    def make_chunker() -> TextFunction:
        tokenizer = make_tokenizer()

        def split_tokens(tokens: np.ndarray) -> list[tuple]:
            ids = np.append(tokens, end_id).astype(ID_TYPE)
            chunks = (
                (start, ids[start : start + capacity])
                for start in range(0, len(ids), capacity)
            )
            return [
                (start, len(chunk), len(ids), chunk.tobytes())
                for start, chunk in chunks
            ]

        return lambda texts: [
            split_tokens(tokens) for tokens in tokenizer.encode(texts)
        ]

    # Add a fixed per-row overhead, since rows use memory even when their text is empty.
    total_bytes = (
        docs.agg(
            F.sum(octet_length(null_to_empty("text")).cast("bigint") + 64)
        ).first()[0]
        or 0
    )
    row_hash = xxhash64(lit(seed), "doc_id", "text", "copy")
    chunks = map_texts(
        "text",
        "ARRAY<STRUCT<start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY>>",
        make_chunker,
    )
    # There is always at least one chunk. With plain inline, Catalyst would add a non-empty check and tokenize twice.
    return (
        with_copy_index(docs)
        .select(
            "doc_id",
            pmod(row_hash, lit(total_bytes // group_bytes + 1)).alias("pack_group"),
            chunks.alias("pieces"),
        )
        .select("doc_id", inline_outer("pieces"), "pack_group")
    )


def pack_pieces(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence, replacing ``pack_group``.

    Other columns are preserved. Offsets are contiguous from 0. Chunks of equal length are ordered by a hash of their
    columns, so packing is deterministic across task retries. A chunk longer than ``capacity`` raises an error.
    """
    chunks = chunks.drop("sequence_id", "offset")
    fields = [field for field in chunks.schema if field.name != "pack_group"]
    rows = chunks.select(
        "pack_group",
        struct(*(col(f"`{field.name}`") for field in fields)).alias("piece"),
    )
    rows = rows.select("*", "piece.length", xxhash64("piece").alias("tie"))

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("tie", "ascending")])
        bins, offsets = first_fit(group["length"].to_pylist(), capacity)
        sequence_ids = (group["pack_group"][0].as_py() << _SEQUENCE_BITS) + np.array(
            bins, np.int64
        )
        return pa.table(
            {
                "piece": group["piece"],
                "sequence_id": sequence_ids,
                "offset": np.array(offsets, np.int64),
            }
        )

    placement_fields = [
        StructField("sequence_id", LongType()),
        StructField("offset", LongType()),
    ]
    packed = rows.groupBy("pack_group").applyInArrow(
        pack, StructType([rows.schema["piece"], *placement_fields])
    )
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, *, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into training sequences.

    Returns one row per sequence: ``sequence_id``, ``n_tokens``, ``n_padding``, ``doc_ids``, ``offsets`` and ``ids``.
    Sequences are padded to ``capacity`` unless their length is a power of two.
    """
    pad_hex = np.array(pad_id, ID_TYPE).tobytes().hex()
    return (
        packed.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS held"),
        )
        .withColumn(
            "n_padding", expr(f"if(bit_count(n_tokens) = 1, 0L, {capacity} - n_tokens)")
        )
        .withColumn(
            "joined",
            expr("aggregate(held.ids, X'', (before, ids) -> concat(before, ids))"),
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "n_padding",
            "held.doc_id AS doc_ids",
            "held.offset AS offsets",
            f"rpad(joined, int({ID_TYPE.itemsize} * (n_tokens + n_padding)), X'{pad_hex}') AS ids",
        )
    )


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the first bin with enough free space. Return the items' bins and offsets.

    Bins are the leaves of a tournament tree in which each node stores the maximum free space in its subtree, so
    finding the first fitting bin and updating the tree both take logarithmic time.
    """
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins = []
    offsets = []
    for length in lengths:
        if length > capacity:
            raise ValueError(
                f"a piece of {length} tokens exceeds the capacity of {capacity}"
            )
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - n_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node > 1 and free_space[node // 2] != (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
    return bins, offsets
