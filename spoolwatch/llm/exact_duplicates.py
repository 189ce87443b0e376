"""Exact deduplication: group by a 128-bit hash of the text, then compare the bytes within each group.

Only texts with a duplicate hash are grouped by their bytes, and those are partially aggregated before the shuffle,
so a text with a billion copies is shuffled once per input partition. Uses only built-in Spark functions.
"""

from collections.abc import Callable, Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, md5, struct, unhex

from spoolwatch.llm.rows import wrap_in_struct, min_row_by_id
from spoolwatch.llm.texts import null_to_empty
from spoolwatch.scaling.lookup import (
    lookup_join,
    broadcast_or_salted_join,
    estimate_total_bytes,
)
from spoolwatch.sources.storage import materialize, materialize_and_measure

ContentHash = Callable[[Column], Column]


def md5_bytes(text: Column) -> Column:
    """Return the 128-bit MD5 digest. Forged collisions are possible but harmless, as the bytes are also compared."""
    return unhex(md5(text))


def find_exact_duplicates(
    docs: DataFrame,
    *,
    keep: Literal["smallest", "largest"] = "smallest",
    carry: Mapping[str, Column] | None = None,
    content_hash: ContentHash = md5_bytes,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns for each input row.

    Byte-identical texts form a group, and ``keep`` selects which id is retained. Null and empty texts share a group.
    Duplicate rows are each counted and returned. A null id is retained only if its group has no non-null id.
    """
    content = null_to_empty("text").cast("binary")
    passthrough_columns = [column.alias(name) for name, column in (carry or {}).items()]
    aggregates = {"smallest": F.min, "largest": F.max}[keep]("doc_id").alias(
        "keep_id"
    ), count("*").alias("group_size")
    hashed_docs = docs.select(
        "doc_id",
        content.alias("content"),
        content_hash(content).alias("hash"),
        struct(*passthrough_columns).alias("carried"),
    )
    hashes = materialize(hashed_docs.drop("content"))
    candidates = lookup_join(
        hashed_docs, _find_duplicate_hashes(hashes), ["hash"], "left_semi"
    )
    groups = candidates.groupBy("hash", "content").agg(*aggregates).drop("content")
    groups, group_bytes = materialize_and_measure(groups, estimate_total_bytes(groups))
    collisions, collision_bytes = materialize_and_measure(
        _find_duplicate_hashes(groups), estimate_total_bytes(groups.select("hash"))
    )

    if collision_bytes:
        # Different texts share these hashes, so join their rows to their groups on content instead.
        colliding_docs = broadcast_or_salted_join(
            hashed_docs, collisions, collision_bytes, ["hash"], "left_semi"
        )
        matched_by_content = lookup_join(
            colliding_docs,
            colliding_docs.groupBy("content").agg(*aggregates),
            ["content"],
        ).drop("content")
        non_colliding_docs = broadcast_or_salted_join(
            hashes, collisions, collision_bytes, ["hash"], "left_anti"
        )
        docs_with_groups = broadcast_or_salted_join(
            non_colliding_docs, groups, group_bytes, ["hash"], "left"
        ).unionByName(matched_by_content)
    else:
        docs_with_groups = broadcast_or_salted_join(
            hashes, groups, group_bytes, ["hash"], "left"
        )
    return docs_with_groups.selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        "doc_id <=> coalesce(keep_id, doc_id) AS kept",
        "carried.*",
    )


def drop_exact_duplicates(
    docs: DataFrame, *, content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the smallest id.

    Null and empty texts are treated as equal. Null ids sort last, and identical rows are reduced to one.
    """
    content = null_to_empty("text").cast("binary")
    hashed_docs = wrap_in_struct(docs, hash=content_hash(content))
    duplicate_hashes, size_bytes = materialize_and_measure(
        _find_duplicate_hashes(hashed_docs),
        estimate_total_bytes(hashed_docs.select("hash")),
    )
    candidates = broadcast_or_salted_join(
        hashed_docs, duplicate_hashes, size_bytes, ["hash"], "left_semi"
    )
    deduplicated_docs = candidates.groupBy(
        "hash", null_to_empty("row.text").cast("binary")
    ).agg(min_row_by_id())
    return (
        broadcast_or_salted_join(
            hashed_docs, duplicate_hashes, size_bytes, ["hash"], "left_anti"
        )
        .select("row.*")
        .union(deduplicated_docs.select("row.*"))
    )


def _find_duplicate_hashes(df: DataFrame) -> DataFrame:
    """Return the hashes that appear in more than one row."""
    return df.groupBy("hash").count().filter("count > 1").select("hash")
