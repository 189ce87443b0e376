"""Exact token counts, with large documents encoded as overlapping chunks across executors.

Each chunk reports the stable token boundaries in its two overlap regions and the number of tokens before each one.
Adjacent chunks are merged at a shared boundary, so the document's count is a sum of per-chunk contributions. If two
adjacent chunks share no boundary, the document is retried with a larger overlap, at worst until it is a single chunk.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead, octet_length, posexplode, sha2, unhex

from spoolwatch.llm.texts import TextFunction, map_texts, null_to_empty
from spoolwatch.llm.vocabularies import Tokenizer, tokenizer_factory
from spoolwatch.scaling.lookup import lookup_join
from spoolwatch.sources.storage import materialize_and_measure

_OVERLAP_GROWTH_FACTOR = 4


def count_tokens(
    docs: DataFrame, vocab_path: str, *, chunk_chars: int = 2**15, overlap: int = 2**8
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens``, ``n_chunks`` and ``overlap`` for each input row.

    ``vocab_path`` points to a ``.model`` or ``.json`` file. Texts larger than ``chunk_chars`` bytes are split every
    ``chunk_chars`` characters, and each chunk extends ``overlap`` characters into the next. The ``overlap`` column
    is the overlap at which all chunks aligned, or 0 if the text was not split. Neither parameter affects the token
    counts. Null and empty texts have zero tokens; duplicate rows and null ids are counted like any other row.
    """
    if chunk_chars < 1 or overlap < 1:
        raise ValueError("chunk_chars and overlap must be positive")
    factory = tokenizer_factory(vocab_path)

    def make_token_counter() -> TextFunction:
        tokenizer = factory()
        return lambda texts: [len(ids) for ids in tokenizer.encode(texts)]

    df = docs.select("doc_id", null_to_empty("text").alias("text"))
    df = df.withColumn("n_bytes", octet_length("text").cast("bigint"))
    counts = df.filter(f"n_bytes <= {chunk_chars}").withColumn(
        "n_tokens", map_texts("text", "BIGINT", make_token_counter)
    )
    counts = counts.selectExpr(
        "doc_id", "n_bytes", "n_tokens", "1L AS n_chunks", "0L AS overlap"
    )

    large_docs = df.filter(f"n_bytes > {chunk_chars}").withColumn(
        "digest", unhex(sha2("text", 256))
    )
    pending = large_docs
    while True:
        stride = max(chunk_chars, 2 * overlap)
        merged = _merge_chunk_counts(_encode_chunks(pending, factory, stride, overlap))
        merged, unaligned_count = materialize_and_measure(
            merged, expr("count_if(NOT aligned)")
        )
        aligned = merged.filter("aligned").withColumn(
            "copy", expr("explode(sequence(1L, copies))")
        )
        counts = counts.union(
            aligned.selectExpr(*counts.columns[:4], f"if(n_chunks > 1, {overlap}L, 0L)")
        )
        if not unaligned_count:
            return counts
        pending = lookup_join(
            large_docs,
            merged.filter("NOT aligned").select("digest").distinct(),
            ["digest"],
            "left_semi",
        )
        overlap *= _OVERLAP_GROWTH_FACTOR


def _encode_chunks(
    large_docs: DataFrame, factory: Callable[[], Tokenizer], stride: int, overlap: int
) -> DataFrame:
    """Return one row per chunk. ``head`` and ``tail`` map overlap positions to the chunk's preceding token count."""

    def split_into_chunks(texts: list[str]) -> list[list[str]]:
        offsets = (range(0, max(len(text) - overlap, 1), stride) for text in texts)
        return [
            [text[start : start + stride + overlap] for start in starts]
            for text, starts in zip(texts, offsets)
        ]

    def make_encoder() -> TextFunction:
        tokenizer = factory()

        def encode(chunk: str) -> tuple:
            token_count, boundaries = tokenizer.stable_boundaries(chunk)
            head = [
                (position, count)
                for position, count in boundaries.items()
                if position < overlap
            ]
            tail = [
                (position - stride, count)
                for position, count in boundaries.items()
                if position >= stride
            ]
            return token_count, head, tail

        return lambda chunks: [encode(chunk) for chunk in chunks]

    chunks = posexplode(
        map_texts("text", "ARRAY<STRING>", lambda: split_into_chunks)
    ).alias("index", "chunk")
    encoded = map_texts(
        "chunk", "tokens BIGINT, head MAP<INT, INT>, tail MAP<INT, INT>", make_encoder
    )
    # The groupBy shuffles a document's chunks across tasks and ensures duplicate rows are encoded only once.
    return (
        large_docs.select("doc_id", "digest", "n_bytes", chunks)
        .groupBy("doc_id", "digest", "n_bytes", "index", "chunk")
        .agg(F.count("*").alias("copies"))
        .withColumn("chunk", encoded)
        .select("doc_id", "digest", "n_bytes", "copies", "index", "chunk.*")
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Aggregate token counts per document. ``aligned`` is true if all adjacent chunks share a boundary.

    Each adjacent pair contributes the left chunk's tokens before the shared boundary minus the right chunk's.
    The subtracted tokens are counted again by the next pair or by the last chunk's total.
    """
    doc_keys = ["doc_id", "digest", "n_bytes", "copies"]
    return (
        chunks.withColumn(
            "next_head",
            lead("head").over(Window.partitionBy(*doc_keys).orderBy("index")),
        )
        .withColumn(
            "seam",
            expr("array_min(array_intersect(map_keys(tail), map_keys(next_head)))"),
        )
        .withColumn(
            "share", expr("if(next_head IS NULL, tokens, tail[seam] - next_head[seam])")
        )
        .groupBy(*doc_keys)
        .agg(
            F.sum("share").alias("n_tokens"),
            F.count("*").alias("n_chunks"),
            expr("count(share) = count(*) AS aligned"),
        )
    )
