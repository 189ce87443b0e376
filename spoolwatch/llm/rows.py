"""Helpers for passing full input rows through joins and handling rows with duplicate ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, min_by, struct, xxhash64

from spoolwatch.llm.texts import null_to_empty
from spoolwatch.scaling.lookup import broadcast_or_salted_join, estimate_total_bytes
from spoolwatch.sources.storage import materialize_and_measure


def wrap_in_struct(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct, so that ``columns`` can be added without name collisions."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def min_row_by_id() -> Column:
    """Aggregate to the ``row`` struct with the smallest id. Null ids sort last, and a content hash breaks ties."""
    return min_by(
        "row", expr("struct(row.doc_id IS NULL, row.doc_id, xxhash64(string(row)))")
    ).alias("row")


def deduplicate_by_id_and_text(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by id and text, keeping the row selected by :func:`min_row_by_id`."""
    unique_rows, duplicate_rows = _split_by_id_uniqueness(
        wrap_in_struct(docs, id_hash=xxhash64("doc_id"))
    )
    if duplicate_rows is None:
        return docs
    deduplicated_rows = duplicate_rows.groupBy(
        "row.doc_id", null_to_empty("row.text")
    ).agg(min_row_by_id())
    return unique_rows.select("row.*").union(deduplicated_rows.select("row.*"))


def with_copy_index(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and a zero-based ``copy`` index among the rows with the same id and text."""
    keyed_docs = docs.select(
        "doc_id",
        null_to_empty("text").alias("text"),
        xxhash64("doc_id").alias("id_hash"),
    )
    unique_rows, duplicate_rows = _split_by_id_uniqueness(keyed_docs)
    unique_rows = unique_rows.selectExpr("doc_id", "text", "0L AS copy")
    if duplicate_rows is None:
        return unique_rows
    # Explode the counts in two stages to keep array sizes bounded for heavily duplicated rows.
    return unique_rows.union(
        duplicate_rows.groupBy("doc_id", "text")
        .count()
        .selectExpr("*", "explode(sequence(0L, count - 1, 65536L)) AS first")
        .selectExpr(
            "doc_id",
            "text",
            "explode(sequence(first, least(first + 65535, count - 1)))",
        )
    )


def _split_by_id_uniqueness(df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows with a unique ``id_hash`` and the rest (``None`` if empty). The check shuffles only ids."""
    duplicate_ids = df.groupBy("id_hash").count().filter("count > 1").drop("count")
    duplicate_ids, size_bytes = materialize_and_measure(
        duplicate_ids, estimate_total_bytes(duplicate_ids)
    )
    if not size_bytes:
        return df, None
    unique_rows, duplicate_rows = (
        broadcast_or_salted_join(df, duplicate_ids, size_bytes, ["id_hash"], how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows, duplicate_rows
