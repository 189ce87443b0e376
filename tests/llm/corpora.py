"""Builders for small test corpora. All texts are synthetic."""

import tracemalloc
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row hash content copy count node root key digest kept keep_id cell tokens draw value_0 start length ids "
    "pack_group n_bytes index score toxic blocks profile id vector _salt _key a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words, with little vocabulary overlap between seeds."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def replace_words(text: str, positions: list[int], prefix: str) -> str:
    """Replace the word at each given position with ``prefix`` followed by that position."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def make_document_table(rows) -> pa.Table:
    """Build a documents table from (id, text) pairs or a mapping, populating the remaining columns."""
    rows = rows.items() if isinstance(rows, dict) else rows
    records = [
        (
            doc_id,
            text,
            ("en", "de", None)[i % 3],
            ("web", None)[i % 2],
            None if text is None else len(text),
        )
        for i, (doc_id, text) in enumerate(rows)
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in records], DOCUMENTS_SCHEMA
    )


def make_documents_df(spark, rows):
    """Create a documents DataFrame that also includes all ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(spark.createDataFrame(make_document_table(rows)))


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def write_input_tables(folder: Path, **tables: pa.Table) -> str:
    """Write the tables to a directory as Parquet and return its path."""
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of an input table into a dictionary keyed by id (the first column)."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def measure_peak_bytes(func) -> int:
    """Return the peak Python and NumPy memory usage, in bytes, while calling ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
