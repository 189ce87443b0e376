"""Readers for the telemetry text files listed in a manifest.

The manifest has the ``source_files`` schema. Its ``file_name`` is relative to the input directory and refers to
a file or a directory of Spark part files. Unlisted files are ignored.
"""

import re
from functools import reduce
from pathlib import PurePosixPath
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from spoolwatch import schemas
from spoolwatch.errors import FileMissingError
from spoolwatch.operators.records import TELEMETRY_KINDS
from spoolwatch.scaling.lookup import lookup_join
from spoolwatch.scaling.ordered import with_running_aggregates
from spoolwatch.session import apply_defaults
from spoolwatch.sources.storage import StoragePath, new_workspace_path
from spoolwatch.sources.tables import UNLIMITED_FILE_AGE_OPTIONS

# Split on line feeds only; a carriage return counts as whitespace within a line.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_PART_FILE_PATTERN = r"^part-\d{5,}-"
_LINE_POSITION_EXPRS = (
    "struct(_metadata.file_name, _metadata.file_block_start) AS split",
    "monotonically_increasing_id() AS place",
)

# Number of tasks used to list subdirectories, unless the cluster has more cores.
_LISTING_TASKS = 64


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest from Parquet, or from a ``.csv`` file with a header."""
    reader = spark.read.schema(schemas.SOURCE_FILES_SCHEMA)
    if path.endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
    return reader.parquet(path)


def read_lines(manifest: DataFrame, folder: str, *, numbered: bool = True) -> DataFrame:
    """Read the files listed in the manifest as ``file_id``, ``line_no`` and ``line``.

    Raises :class:`FileMissingError` if a listed telemetry file is missing; empty files are allowed. Large files
    are split across tasks, so line numbering requires a row count per split and a shuffle. Pass ``numbered=False``
    to skip both when line numbers are not needed.
    """
    spark = manifest.sparkSession
    extra_exprs = _LINE_POSITION_EXPRS if numbered else ()
    _configure_listing_parallelism(spark)
    line_dfs, visible_uris = [], []
    if StoragePath(spark, folder).exists():
        text_df = spark.read.text(folder, **_TEXT_OPTIONS)
        line_dfs = [_join_manifest(text_df, manifest, folder, *extra_exprs)]
        visible_uris = text_df.inputFiles()
    hidden_files = _find_hidden_files(manifest, folder, visible_uris)
    if hidden_files or not line_dfs:
        # Spark skips hidden files even when given their paths explicitly, so stage copies under visible names.
        staging_dir = StoragePath(spark, new_workspace_path(spark, "hidden-files"))
        staging_dir.make_folder()
        for file_id, file in hidden_files.items():
            file.copy_to(staging_dir / str(file_id))
        staged_manifest = manifest.withColumn("file_name", expr("string(file_id)"))
        line_dfs.append(
            _join_manifest(
                spark.read.text(staging_dir.path, **_TEXT_OPTIONS),
                staged_manifest,
                staging_dir.path,
                *extra_exprs,
            )
        )
    lines = reduce(DataFrame.union, line_dfs)
    if not numbered:
        return lines
    numbered_lines = with_running_aggregates(
        lines, ["file_id"], "place", {"line_no": (F.sum, "1L")}, block="split"
    )
    return numbered_lines.select("file_id", "line_no", "line")


def stream_lines(manifest: DataFrame, folder: str) -> DataFrame:
    """Stream ``file_id`` and ``line`` from the listed files as they arrive in the directory.

    File streams skip names starting with ``_`` or ``.``, so a manifest listing such a telemetry file is rejected.
    """
    hidden_file = (
        manifest.filter(col("kind").isin(*TELEMETRY_KINDS))
        .filter("file_name RLIKE '(^|/)[_.]'")
        .first()
    )
    if hidden_file is not None:
        raise FileMissingError(
            hidden_file.file_name, "has a name that hides it from streams"
        )
    _configure_listing_parallelism(manifest.sparkSession)
    reader = manifest.sparkSession.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
    return _join_manifest(reader.text(folder, **_TEXT_OPTIONS), manifest, folder)


def _configure_listing_parallelism(spark: SparkSession) -> None:
    """Cap file listing parallelism. Spark's default of one task per directory costs more than the listing itself.

    The setting is left on the session because a stream lists its directory again for every micro-batch.
    """
    num_tasks = max(_LISTING_TASKS, spark.sparkContext.defaultParallelism)
    apply_defaults(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)},
    )


def _find_hidden_files(
    manifest: DataFrame, folder: str, visible_uris: list[str]
) -> dict[int, StoragePath]:
    """Return manifest files that exist but are omitted from Spark's listing. Raise if a telemetry file is missing."""
    root = StoragePath(manifest.sparkSession, folder)
    paths = [
        PurePosixPath(unquote(urlsplit(uri).path))
        for uri in (root.uri(), *visible_uris)
    ]
    relative_paths = [path.relative_to(paths[0]) for path in paths[1:]]
    visible_names = {
        *map(str, relative_paths),
        *(
            str(path.parent)
            for path in relative_paths
            if re.match(_PART_FILE_PATTERN, path.name)
        ),
    }
    hidden_files = {}
    for file_id, name, kind in manifest.select(
        "file_id", "file_name", "kind"
    ).toLocalIterator():
        if name in visible_names:
            continue
        if (root / name).is_file():
            hidden_files[file_id] = root / name
        elif kind in TELEMETRY_KINDS:
            raise FileMissingError(name, f"is not a readable file under {folder}")
    return hidden_files


def _join_manifest(
    text_df: DataFrame, manifest: DataFrame, folder: str, *extra_exprs: str
) -> DataFrame:
    root_uri = StoragePath(manifest.sparkSession, folder).uri().rstrip("/")
    name_sql = f"substring(_metadata.file_path, {len(root_uri) + 2})"
    # A plus sign is literal in a URI path, so escape it to stop url_decode from turning it into a space.
    name_sql = f"IF(contains({name_sql}, '%'), url_decode(replace({name_sql}, '+', '%2B')), {name_sql})"
    # The manifest may list a part file by its own name or by its parent directory.
    parent_sql = "left(name, length(name) - length(substring_index(name, '/', -1)) - 1)"
    lines = text_df.selectExpr(
        f"{name_sql} AS name",
        f"_metadata.file_name RLIKE r'{_PART_FILE_PATTERN}' AS part",
        "value",
        *extra_exprs,
    )
    lines = lines.withColumn(
        "file_name", expr(f"explode(IF(part, array(name, {parent_sql}), array(name)))")
    )
    lines = lines.withColumnRenamed("value", "line").drop("name", "part")
    return lookup_join(
        lines, manifest.select("file_name", "file_id"), ["file_name"]
    ).drop("file_name")
