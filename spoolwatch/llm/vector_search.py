"""Approximate maximum inner product search using a permutation index.

Each vector is represented by the order of its nearest pivots and added to the posting lists of the first few.
A query probes the posting lists of its own nearest pivots, ranks their entries by the footrule distance between pivot
orders, and reranks the closest by exact inner product. Posting lists and their queries are split into blocks, and each
pair of blocks forms a tile, so a skewed pivot is spread over many tasks without dropping rows. The pivot count grows
with the square root of the vector count, so each posting list holds a smaller fraction of the corpus as it grows.

The number of posting lists to probe and the reranking cutoff depend on the data. Both are calibrated by running a
brute-force search over all rows for a sample of queries and choosing limits that reach the target recall on it.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    dense_rank,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    split,
    xxhash64,
)

from spoolwatch.llm.permutations import (
    MAX_DEPTH,
    MAX_PIVOTS,
    Pivots,
    as_matrix,
    normalize_vectors,
    rerank,
)
from spoolwatch.sources.storage import materialize, materialize_and_measure
from spoolwatch.sources.tables import empty_table

_PAIR_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"

# Batch sizes within a task: queries compared against a block, and vector-to-pivot angles sorted.
_QUERIES_AT_ONCE, _ANGLES_AT_ONCE = 256, 2**19

# With fewer pivots the vector representation is too coarse, even for a small corpus.
_DEFAULT_PIVOT_COUNT = 256


@dataclass(frozen=True)
class SearchSettings:
    """Index and search settings.

    ``pivots`` pivots are chosen from a sample of ``pivot_sample`` vectors, or twice the pivot count if that is larger.
    Each vector is represented by its ``depth`` nearest pivots and added to ``postings`` posting lists, which are split
    into blocks of ``block_rows``. The search is calibrated to reach ``recall`` on ``trial_queries`` sampled queries.
    """

    pivots: int | None = None
    depth: int = 128
    postings: int = 4
    block_rows: int = 4096
    pivot_sample: int = 4096
    trial_queries: int = 256
    recall: float = 0.96

    def __post_init__(self) -> None:
        if not (
            0 < self.pivot_count(0) <= MAX_PIVOTS
            and 0 < self.postings <= self.depth <= MAX_DEPTH
        ):
            raise ValueError(
                f"pivots may be at most {MAX_PIVOTS}, depth {MAX_DEPTH} and postings the depth"
            )
        if not 0 < self.recall <= 1:
            raise ValueError("recall must be above 0 and at most 1")

    def pivot_count(self, n_vectors: int) -> int:
        """Return ``pivots`` if set, otherwise the square root of ``n_vectors`` clamped between 256 and 16,384."""
        return (
            min(max(math.isqrt(n_vectors), _DEFAULT_PIVOT_COUNT), MAX_PIVOTS)
            if self.pivots is None
            else self.pivots
        )


@dataclass(frozen=True)
class _ProbeLimits:
    """The number of posting lists to probe per query, and the maximum footrule distance to rerank."""

    files: int
    footrule: int


def nearest_vectors(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` candidates: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``. The score is the exact inner product in double precision, with ties
    broken by the smaller id. A query never matches its own id, and returns all candidates if there are at most ``k``.
    Rows with a null id, and vectors that are null, zero or contain a null or non-finite component, are dropped.
    Duplicate ids are resolved by keeping the smallest vector. Vectors of unequal length are zero-padded.
    """
    max_dim = F.max(F.size("vector"))
    queries, query_dim = materialize_and_measure(
        _filter_valid_vectors(queries), max_dim
    )
    candidates, candidate_dim, n_candidates = materialize_and_measure(
        _filter_valid_vectors(candidates), max_dim, count("*")
    )
    if not query_dim or not candidate_dim or k < 1:
        return _top_k_per_query(empty_table(queries.sparkSession, _PAIR_SCHEMA), k)
    pivots = _sample_pivots(
        candidates, n_candidates, max(query_dim, candidate_dim), settings
    )
    limits = _calibrate_probe_limits(queries, candidates, pivots, k, settings)

    entries = materialize(
        _with_pivot_order(
            candidates, pivots, lambda orders: np.full(len(orders), settings.postings)
        )
    )
    list_sizes = _posting_list_sizes(entries, pivots)

    def count_lists_to_probe(orders: np.ndarray) -> np.ndarray:
        """Return each query's probe count, raised if its nearest lists may hold too few distinct candidates."""
        too_few = np.cumsum(list_sizes[orders], axis=1) < (k + 1) * settings.postings
        return np.maximum(too_few.sum(axis=1) + 1, limits.files)

    probes = materialize(_with_pivot_order(queries, pivots, count_lists_to_probe))
    entry_blocks = _lookup_by_posting_list(list_sizes // settings.block_rows + 1)
    probe_blocks = _lookup_by_posting_list(
        _posting_list_sizes(probes, pivots) // settings.block_rows + 1
    )
    tiles = _assign_tiles(
        entries,
        ("entry_block", entry_blocks),
        ("probe_block", probe_blocks),
        is_query=False,
    )
    tiles = tiles.unionByName(
        _assign_tiles(
            probes, ("probe_block", probe_blocks), ("entry_block", entry_blocks), True
        )
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, pivots, limits.footrule, k)

    return _top_k_per_query(
        tiles.groupBy("file", "entry_block", "probe_block").applyInArrow(
            search, _PAIR_SCHEMA
        ),
        k,
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    return (
        df.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
        .filter(
            "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
        )
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _sample(df: DataFrame, size: int) -> pa.Table:
    return df.orderBy(xxhash64("id"), "id").limit(size).toArrow()


def _sample_pivots(
    candidates: DataFrame, n_candidates: int, dimensions: int, settings: SearchSettings
) -> Pivots:
    """Select the first distinct unit vectors in a random sample, so that pivots follow the data distribution."""
    n_pivots = settings.pivot_count(n_candidates)
    sample = normalize_vectors(
        as_matrix(
            _sample(candidates, max(settings.pivot_sample, 2 * n_pivots))["vector"],
            dimensions,
        )
    )
    pivot_indices = np.sort(np.unique(sample, axis=0, return_index=True)[1])[:n_pivots]
    return Pivots(sample[pivot_indices], min(settings.depth, len(pivot_indices)))


def _calibrate_probe_limits(
    queries: DataFrame,
    candidates: DataFrame,
    pivots: Pivots,
    k: int,
    settings: SearchSettings,
) -> _ProbeLimits:
    """Calibrate on exact results for sampled queries. Probing and shortlisting each get half the recall loss budget."""
    sample = _sample(queries, settings.trial_queries)
    dimensions = pivots.vectors.shape[1]
    query_ids = sample["id"].to_numpy()
    query_vectors = as_matrix(sample["vector"], dimensions)
    query_orders = pivots.orders(query_vectors)
    pivot_ranks = np.argsort(query_orders, axis=1)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, pivots):
            ids = batch["id"].to_numpy()
            vectors = as_matrix(batch["vector"], dimensions)
            not_self = query_ids[:, None] != ids
            shortlist = (
                _bottom_k_mask(
                    np.where(not_self, -(query_vectors @ vectors.T), np.inf), k
                )
                & not_self
            )
            rows, columns, scores = rerank(query_vectors, vectors, ids, shortlist, k)
            orders = pivots.orders(vectors)
            probes_needed = (
                pivot_ranks[rows[:, None], orders[columns, : settings.postings]].min(
                    axis=1
                )
                + 1
            )
            footrules = pivots.footrules(query_orders, orders)[rows, columns]
            names = "query_id", "vec_id", "score", "files", "footrule"
            yield pa.record_batch(
                [query_ids[rows], ids[columns], scores, probes_needed, footrules], names
            )

    ground_truth = _top_k_per_query(
        candidates.mapInArrow(
            search_brute_force, f"{_PAIR_SCHEMA}, files BIGINT, footrule INT"
        ),
        k,
    ).toArrow()
    if not ground_truth.num_rows:
        return _ProbeLimits(len(pivots.vectors), pivots.depth * (pivots.depth + 1))
    quantile = (1 + settings.recall) / 2
    return _ProbeLimits(
        *(
            int(np.quantile(ground_truth[name], quantile, method="higher"))
            for name in ("files", "footrule")
        )
    )


def _with_pivot_order(
    df: DataFrame, pivots: Pivots, count_lists: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Add each vector's binary ``pivot_order`` and its nearest posting lists (``files``), sized by ``count_lists``."""

    def encode_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in _slice_batches(batches, pivots):
            orders = pivots.orders(as_matrix(vectors, pivots.vectors.shape[1]))
            prefixes = pa.array(
                [order[: pivots.depth].tobytes() for order in orders], pa.binary()
            )
            list_ids = [
                order[:size]
                for order, size in zip(orders.astype(np.int32), count_lists(orders))
            ]
            yield pa.StructArray.from_arrays(
                [prefixes, pa.array(list_ids)], ["pivot_order", "files"]
            )

    encoded = arrow_udf(encode_vectors, "pivot_order BINARY, files ARRAY<INT>")(
        "vector"
    )
    return df.withColumn("described", encoded).select("id", "vector", "described.*")


def _posting_list_sizes(df: DataFrame, pivots: Pivots) -> np.ndarray:
    sizes = dict(
        df.select(explode("files").alias("file")).groupBy("file").count().collect()
    )
    return np.array([sizes.get(pivot, 0) for pivot in range(len(pivots.vectors))])


def _lookup_by_posting_list(values: np.ndarray) -> Column:
    """Index ``values`` by ``file``. Spark constant-folds the string; one literal per value would slow planning."""
    return split(lit(",".join(map(str, values))), ",").cast("array<int>")[col("file")]


def _assign_tiles(
    df: DataFrame,
    this_side: tuple[str, Column],
    other_side: tuple[str, Column],
    is_query: bool,
) -> DataFrame:
    """Per posting list, hash each row to one block on its side and replicate it to every block on the other side."""
    return (
        df.select(
            "id",
            "vector",
            "pivot_order",
            lit(is_query).alias("is_query"),
            explode("files").alias("file"),
        )
        .withColumn(this_side[0], pmod(xxhash64("id"), this_side[1]).cast("int"))
        .withColumn(other_side[0], explode(sequence(lit(0), other_side[1] - 1)))
    )


def _search_tile(tile: pa.Table, pivots: Pivots, max_footrule: int, k: int) -> pa.Table:
    """Return each query's top ``k`` entries within ``max_footrule``, or among its closest if too few qualify."""

    def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        orders = np.frombuffer(
            b"".join(table["pivot_order"].to_pylist()), pivots.number_type
        ).reshape(-1, pivots.depth)
        return (
            table["id"].to_numpy(),
            as_matrix(table["vector"], pivots.vectors.shape[1]),
            orders,
        )

    is_query = tile["is_query"].to_numpy()
    queries, (ids, vectors, orders) = tile.filter(is_query), unpack(
        tile.filter(~is_query)
    )
    results = [(ids[:0], ids[:0], np.zeros(0))]
    for offset in range(0, len(queries) if len(ids) else 0, _QUERIES_AT_ONCE):
        query_ids, query_vectors, query_orders = unpack(
            queries.slice(offset, _QUERIES_AT_ONCE)
        )
        footrules = pivots.footrules(query_orders, orders)
        shortlist = ((footrules <= max_footrule) | _bottom_k_mask(footrules, k + 1)) & (
            query_ids[:, None] != ids
        )
        rows, columns, scores = rerank(query_vectors, vectors, ids, shortlist, k)
        results.append((query_ids[rows], ids[columns], scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _bottom_k_mask(values: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` smallest values in each row, including ties."""
    kth = min(k, values.shape[1]) - 1
    return ~(values > np.partition(values, kth, axis=1)[:, kth, None])


def _slice_batches(
    batches: Iterator[pa.Array | pa.RecordBatch], pivots: Pivots
) -> Iterator[pa.Array | pa.RecordBatch]:
    size = _ANGLES_AT_ONCE // max(len(pivots.vectors), _DEFAULT_PIVOT_COUNT)
    for batch in batches:
        for offset in range(0, len(batch), size):
            yield batch.slice(offset, size)


def _top_k_per_query(pairs: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` pairs. Duplicates from several posting lists share a rank and are deduplicated."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        pairs.select("query_id", rank.alias("rank"), *pairs.columns[1:])
        .filter(col("rank") <= k)
        .distinct()
    )
