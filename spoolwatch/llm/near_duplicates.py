"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

1. Compute a signature for every document. Link exact duplicates (identical shingle sets) immediately and keep one
   representative for the remaining steps.
2. Build posting lists keyed by coordinate and value. Filter out documents that share too few lists to reach the
   collision threshold, which eliminates most of a corpus.
3. Apply prefix filtering: keep each document only in its rarest lists, just enough that two documents above the
   threshold must share one. This skips the long lists caused by boilerplate.
4. Combine lists with the same leader (their most central document) into a candidate group. Merge each group's lists
   in bounded-size blocks: count collisions, then verify pairs above the threshold on their full shingle sets.
5. Compare a group's blocks pairwise in tiles, skipping pairs of documents already connected to the leader. This keeps
   the cost linear for a very large cluster of near duplicates.
6. Compare unconnected members, which resemble the leader but are not in its component, with the rest of the group.
   If there are many (e.g. templated pages), first prune those whose exclusive shingles rule out any match.

Tasks return spanning edges rather than all pairs, and posting lists are never truncated.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from spoolwatch.llm.components import connected_components
from spoolwatch.llm.minhash import MinHash
from spoolwatch.llm.rows import wrap_in_struct, deduplicate_by_id_and_text
from spoolwatch.llm.texts import map_texts
from spoolwatch.scaling.lookup import (
    lookup_join,
    salted_join,
    broadcast_or_salted_join,
    estimate_total_bytes,
)
from spoolwatch.sources.storage import materialize, materialize_and_measure

# Number of shingle and signature values per block (4 MB). Each task holds two blocks.
BLOCK_VALUES = 2**19

# With at least this many blocks of unconnected members, counting a group's shingles shuffles less data than tiling it.
_MANY_BLOCKS = 4


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), *, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per input row.

    ``component_id`` is the smallest id in the document's connected component, and the document with that id is kept.
    Text with no words never matches. Rows that share an id form a single node with the union of their edges.
    Rows with a null id never match, have a null component and are kept.
    """
    sketches = materialize(_compute_sketches(docs, minhash))
    roots = _find_component_roots(docs, sketches, minhash, block_values).toDF(
        "doc_id", "root"
    )
    return lookup_join(
        sketches.select("doc_id", "n_shingles"), roots, ["doc_id"], "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the documents kept by :func:`find_near_duplicates`, deduplicated by id and text."""
    duplicate_ids = _find_component_roots(
        docs, materialize(_compute_sketches(docs, minhash)), minhash, BLOCK_VALUES
    ).select("node")
    rows = wrap_in_struct(
        deduplicate_by_id_and_text(docs), node=col("doc_id").cast("bigint")
    )
    return lookup_join(rows, duplicate_ids, ["node"], "left_anti").select("row.*")


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute the size, 128-bit digest and MinHash signature of each document's shingle set."""

    def sketch_batch(texts: list[str]) -> list[tuple]:
        sets = [minhash.shingles(text) for text in texts]
        pairs = zip(sets, minhash.signatures(sets))
        return [
            (len(shingles), xxhash.xxh3_128_digest(shingles), signature)
            for shingles, signature in pairs
        ]

    sketch_col = map_texts(
        "text",
        "n_shingles BIGINT, digest BINARY, signature ARRAY<BIGINT>",
        lambda: sketch_batch,
    )
    return docs.select(col("doc_id").cast("bigint"), sketch_col.alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _find_component_roots(
    docs: DataFrame, sketches: DataFrame, minhash: MinHash, block_values: int
) -> DataFrame:
    """Return ``node`` and ``root`` for every document connected to one with a smaller id."""
    sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    id_ranges = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    exact_dups = lookup_join(
        sketches.select("doc_id", "digest"),
        id_ranges.filter("first < last").drop("last"),
        ["digest"],
    )
    exact_dups = exact_dups.filter("doc_id != first").select("doc_id", "first")
    exact_dups, exact_dup_bytes = materialize_and_measure(
        exact_dups, estimate_total_bytes(exact_dups)
    )

    deduped = broadcast_or_salted_join(
        sketches, exact_dups, exact_dup_bytes, ["doc_id"], "left_anti"
    )
    members = materialize(
        _build_candidate_groups(
            materialize(_filter_candidate_sketches(deduped, minhash)), minhash
        )
    )
    sets = materialize(_shingle_sets(docs, members, minhash))

    large_groups, large_groups_bytes = _block_counts(
        members, ["leader"], block_values, least=2
    )
    blocks = _assign_blocks(
        broadcast_or_salted_join(
            members, large_groups, large_groups_bytes, ["leader"], "left"
        )
    )
    # Replicate two members to every block so their near duplicates are connected without cross-block comparisons:
    # the leader, and the shortest member, which among templated pages is the most similar to each of the others.
    anchors = large_groups.withColumn(
        "doc_id", expr("explode(array_distinct(array(leader, shortest)))")
    )
    anchors = anchors.selectExpr(
        "leader", "doc_id", "explode(sequence(0L, blocks - 1)) AS block"
    )
    tiles = blocks.select(*anchors.columns).union(anchors)
    tiles = tiles.selectExpr(
        "leader",
        "block AS low",
        "block AS high",
        "false AS upper",
        "doc_id",
        "doc_id AS root",
    )
    roots = connected_components(exact_dups.union(_merge_tiles(tiles, sets, minhash)))
    if not large_groups_bytes:
        return roots
    flagged = _flag_unconnected_members(
        broadcast_or_salted_join(
            members, large_groups, large_groups_bytes, ["leader"], "left_semi"
        ),
        roots,
    )
    tiles = _build_comparison_tiles(
        _prune_candidates(flagged, sets, minhash, block_values), block_values
    )
    return connected_components(roots.union(_merge_tiles(tiles, sets, minhash)))


def _filter_candidate_sketches(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Keep the sketches of documents that share enough posting lists to reach the collision threshold."""
    postings = sketches.select("doc_id", explode("signature").alias("key"))
    key_stats = postings.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("length")
    )
    count_deltas = sketches.selectExpr("doc_id", f"{minhash.coordinates} AS shared")
    count_deltas = count_deltas.union(
        key_stats.filter("length = 1").selectExpr("doc_id", "-1")
    )
    candidates = count_deltas.groupBy("doc_id").agg(F.sum("shared").alias("shared"))
    candidates = candidates.filter(f"shared >= {minhash.min_collisions()}").select(
        "doc_id"
    )
    return lookup_join(sketches, candidates, ["doc_id"], "left_semi").dropDuplicates(
        ["doc_id", "digest"]
    )


def _build_candidate_groups(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Group documents so that any two that can match share a leader.

    Returns ``leader``, ``doc_id`` and ``weight``, the document's number of shingle and signature values.
    """
    min_collisions = minhash.min_collisions()
    postings = sketches.select(
        "doc_id", "digest", "n_shingles", explode("signature").alias("key")
    )
    list_lengths = (
        postings.groupBy("key").agg(count("*").alias("length")).filter("length > 1")
    )
    prefixes = materialize(
        salted_join(postings, list_lengths, ["key"])
        .groupBy("doc_id", "digest", "n_shingles")
        .agg(
            expr("sort_array(collect_list(struct(length, key))) AS lists"),
            F.sum("length").alias("centrality"),
        )
        .filter(f"size(lists) >= {min_collisions}")
        .selectExpr(
            "doc_id",
            "centrality",
            f"n_shingles + {minhash.coordinates} AS weight",
            f"slice(lists.key, 1, size(lists) - {min_collisions} + 1) AS keys",
        )
    ).selectExpr("doc_id", "centrality", "weight", "explode(keys) AS key")
    leaders = prefixes.groupBy("key").agg(
        expr("max(struct(centrality, doc_id)).doc_id AS leader"), count("*")
    )
    leaders = leaders.toDF("key", "leader", "length").filter("length > 1")
    return (
        salted_join(prefixes, leaders, ["key"])
        .groupBy("leader", "doc_id")
        .agg(F.max("weight").alias("weight"))
    )


def _shingle_sets(docs: DataFrame, members: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute the full shingle sets of candidate group members.

    Shingle sets are larger than their source text, so they are not stored for the whole corpus.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    texts = lookup_join(
        texts, members.select("doc_id").distinct(), ["doc_id"], "left_semi"
    ).distinct()
    shingles = map_texts(
        "text",
        "BINARY",
        lambda: lambda batch: [minhash.shingles(text).tobytes() for text in batch],
    )
    return texts.select("doc_id", shingles.alias("shingles"))


def _block_counts(
    members: DataFrame, keys: list[str], block_values: int, least: int
) -> tuple[DataFrame, int]:
    """Compute the number of ``blocks`` and the ``shortest`` member of each group needing ``least`` or more blocks.

    Returns the resulting DataFrame and its estimated size in bytes.
    """
    counts = members.groupBy(*keys).agg(
        expr(f"least(ceil(sum(weight) / {block_values}), count(*)) AS blocks"),
        expr("min(struct(weight, doc_id)).doc_id AS shortest"),
    )
    counts = counts.filter(f"blocks >= {least}")
    return materialize_and_measure(counts, estimate_total_bytes(counts))


def _assign_blocks(members: DataFrame) -> DataFrame:
    return members.withColumn(
        "block", expr("pmod(xxhash64(doc_id), coalesce(blocks, 1L))")
    )


def _flag_unconnected_members(group_members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each member's current ``root`` and a ``stray`` flag, set if it is not yet connected to its leader."""
    members = lookup_join(
        group_members, roots.toDF("doc_id", "root"), ["doc_id"], "left"
    )
    return lookup_join(
        members, roots.toDF("leader", "leader_root"), ["leader"], "left"
    ).selectExpr(
        "leader",
        "doc_id",
        "weight",
        "coalesce(root, doc_id) AS root",
        "coalesce(root, doc_id) != coalesce(leader_root, leader) AS stray",
    )


def _prune_candidates(
    members: DataFrame, sets: DataFrame, minhash: MinHash, block_values: int
) -> DataFrame:
    """Drop members that provably have no match from groups with many unconnected members. Leaders are always kept.

    Shingles exclusive to one member (``private``) are in no intersection, and they enlarge the union with even the
    group's smallest set. This gives an upper bound on the member's Jaccard similarity to every other member.
    """
    groups, n_bytes = _block_counts(
        members.filter("stray"), ["leader"], block_values, least=_MANY_BLOCKS
    )
    if not n_bytes:
        return members
    to_check, others = (
        broadcast_or_salted_join(members, groups, n_bytes, ["leader"], how)
        for how in ("left_semi", "left_anti")
    )
    sizes = _set_sizes(
        lookup_join(sets, to_check.select("doc_id").distinct(), ["doc_id"], "left_semi")
    )
    to_check = lookup_join(to_check, sizes, ["doc_id"])
    to_check = lookup_join(
        to_check,
        to_check.groupBy("leader").agg(F.min("size").alias("smallest")),
        ["leader"],
    )
    can_match = f"100 * (size - private) >= {minhash.similarity_percent} * greatest(size, private + smallest)"
    return (
        to_check.filter(f"{can_match} OR sets > 1 OR doc_id = leader")
        .select(*members.columns)
        .unionByName(others)
    )


def _set_sizes(sets: DataFrame) -> DataFrame:
    """Return each id's number of ``sets``, minimum set ``size``, and count of shingles in only one set (``private``)."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            batch_sets = [
                np.frombuffer(value, np.int64)
                for value in batch["shingles"].to_pylist()
            ]
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), [len(shingles) for shingles in batch_sets]
            )
            shingles, first_idx, counts = np.unique(
                np.concatenate(batch_sets), return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {"shingle": shingles, "doc_id": doc_ids[first_idx], "holders": counts}
            )

    exclusive_shingles = (
        sets.mapInArrow(count_shingles, "shingle BIGINT, doc_id BIGINT, holders BIGINT")
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.sum("holders").alias("holders"))
        .filter("holders = 1")
        .selectExpr("doc_id", "bigint(NULL) AS size")
    )
    rows = sets.selectExpr("doc_id", "octet_length(shingles) div 8 AS size").union(
        exclusive_shingles
    )
    return rows.groupBy("doc_id").agg(
        count("size").alias("sets"),
        F.min("size").alias("size"),
        expr("count_if(size IS NULL) AS private"),
    )


def _build_comparison_tiles(members: DataFrame, block_values: int) -> DataFrame:
    """Build tiles that compare each unconnected member with every other member of its group.

    Blocks of unconnected members are numbered from 0 up and the rest from -1 down. A tile is a pair of blocks in
    which the higher-numbered block holds unconnected members.
    """
    counts, n_bytes = _block_counts(members, ["leader", "stray"], block_values, least=1)
    unconnected_counts = counts.filter("stray").selectExpr(
        "leader", "blocks AS stray_blocks"
    )
    connected_counts = counts.filter("NOT stray").selectExpr(
        "leader", "blocks AS core_blocks"
    )
    members = _assign_blocks(
        broadcast_or_salted_join(members, counts, n_bytes, ["leader", "stray"], "inner")
    )
    members = broadcast_or_salted_join(
        members, unconnected_counts, n_bytes, ["leader"], "inner"
    )
    return (
        broadcast_or_salted_join(
            members, connected_counts, n_bytes, ["leader"], "inner"
        )
        .withColumn("own", expr("if(stray, block, -1 - block)"))
        .withColumn(
            "met",
            expr("explode(sequence(if(stray, -core_blocks, 0L), stray_blocks - 1))"),
        )
        .selectExpr(
            "leader",
            "least(own, met) AS low",
            "greatest(own, met) AS high",
            "own > met AS upper",
            "doc_id",
            "root",
        )
    )


def _merge_tiles(tiles: DataFrame, sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the spanning edges of each tile, either within its single block or between its two blocks."""

    def find_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("upper", "ascending"), ("doc_id", "ascending")])
        n_lower = tile.num_rows - int(np.count_nonzero(tile["upper"].to_numpy()))
        shingles = [
            np.frombuffer(value, np.uint64) for value in tile["shingles"].to_pylist()
        ]
        index_pairs = minhash.spanning_links(
            shingles, tile["root"].to_numpy(), n_lower % tile.num_rows
        )
        edges = tile["doc_id"].to_numpy()[
            np.array(list(index_pairs), np.int64).reshape(-1, 2)
        ]
        return pa.table({"one": edges[:, 0], "other": edges[:, 1]})

    tiles_with_shingles = tiles.join(sets.hint("merge"), "doc_id")
    return tiles_with_shingles.groupBy("leader", "low", "high").applyInArrow(
        find_edges, "one BIGINT, other BIGINT"
    )
