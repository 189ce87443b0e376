"""Reads, overwrites and exactly-once appends for plain Parquet tables."""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from spoolwatch import schemas
from spoolwatch.sources.storage import StoragePath

# The directory where Spark's streaming file sink logs its committed files.
SINK_METADATA_DIR = "_spark_metadata"

# Tables of readings are partitioned by this column.
DAY_PARTITION_COLUMN = "processed_date"

# By default a file stream ignores files over a week older than the newest one, even if they just arrived.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognises as an empty relation."""
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(to_struct_type(schema)).alias("row"))
        .select("row.*")
    )


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    missing_ok: bool = False,
) -> DataFrame:
    """Read all non-hidden files of a table, regardless of name. With ``missing_ok``, a missing table reads as empty.

    Reading from the table root excludes files that a streaming sink has not committed.
    """
    if missing_ok and not StoragePath(spark, path).exists():
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path)


def read_silver(
    spark: SparkSession, path: str, *, missing_ok: bool = False
) -> DataFrame:
    """Read the silver readings table, whether unpartitioned or partitioned by day."""
    return read_table(
        spark, path, schemas.SILVER_SCHEMA, missing_ok=missing_ok
    ).selectExpr(*schemas.SILVER_COLUMNS)


def contains_parquet(df: DataFrame) -> bool:
    """Return whether any input file is Parquet, based on its extension or else its magic bytes."""
    return any(
        uri.endswith(".parquet")
        or StoragePath(df.sparkSession, unquote(uri)).starts_with(b"PAR1")
        for uri in df.inputFiles()
    )


def create_table(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows as a new table and read it back. Fails if the path already exists."""
    rows.write.parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise ``ValueError`` if the paths overlap, since overwriting the target could delete source data."""
    if StoragePath(spark, source).overlaps(StoragePath(spark, target)):
        raise ValueError(f"{target} cannot be replaced because it overlaps {source}")


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a table with the given rows and read it back."""
    rows.write.parquet(path, mode="overwrite")
    return read_table(rows.sparkSession, path, rows.schema)


def write_with_success_marker(
    rows: DataFrame, path: str, partition_cols: list[str] | None = None
) -> None:
    """Overwrite a job-owned directory, including partial output, and add ``_SUCCESS`` regardless of cluster defaults."""
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(path, mode="overwrite", partitionBy=partition_cols)


def write_if_absent(
    spark: SparkSession, path: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Build and write a table unless it is already committed, so a restarted job reads the same rows."""
    if StoragePath(spark, path).is_written():
        return spark.read.parquet(path)
    rows = build_fn()
    write_with_success_marker(rows, path)
    return read_table(spark, path, rows.schema)


def apply_partition_layout(rows: DataFrame, path: str) -> tuple[DataFrame, list[str]]:
    """Return the rows in the target table's layout, along with its partition columns.

    Readings are partitioned by day unless the table already stores unpartitioned files in its root.
    """
    table_path = StoragePath(rows.sparkSession, path)
    if "processed_at" in rows.columns and (
        table_path.holds(f"{DAY_PARTITION_COLUMN}=*") or not table_path.holds("[^_.]*")
    ):
        return rows.withColumn(DAY_PARTITION_COLUMN, expr("date(processed_at)")), [
            DAY_PARTITION_COLUMN
        ]
    return rows, []


def require_appendable(rows: DataFrame, path: str) -> None:
    """Raise ``ValueError`` if the appended rows would not be visible to the table's readers."""
    table_path = StoragePath(rows.sparkSession, path)
    if (table_path / SINK_METADATA_DIR).exists():
        raise ValueError(
            f"{path} belongs to a streaming file sink, whose log would hide appended files"
        )
    if table_path.holds("*=*") and not apply_partition_layout(rows, path)[1]:
        raise ValueError(
            f"{path} is divided into partition folders, which would hide appended files"
        )


def move_files(source: StoragePath, target: StoragePath) -> None:
    """Recursively move non-hidden files from ``source`` to ``target``, preserving relative paths."""
    target.make_folder()
    for name in source.visible_names():
        if (source / name).is_file():
            (source / name).move_to(target / name)
        else:
            move_files(source / name, target / name)


def append_idempotent(rows: DataFrame, path: str, batch_name: str) -> bool:
    """Append a named batch to a table exactly once, even if the call is interrupted or retried.

    The batch is first written to a hidden staging directory and committed by its success marker; its files are
    then moved into the table. A retry only moves the remaining files and returns ``False``. Multiple writers can
    share the table.
    """
    table_path = StoragePath(rows.sparkSession, path)
    staging_dir = table_path / f"_batches/{batch_name}"
    is_new = not staging_dir.is_written()
    if is_new:
        rows, partition_cols = apply_partition_layout(rows, path)
        write_with_success_marker(rows, staging_dir.path, partition_cols)
    move_files(staging_dir, table_path)
    return is_new
