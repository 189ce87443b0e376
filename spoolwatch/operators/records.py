"""Parse lines of telemetry files into typed records.

``files`` is a manifest with the columns of ``source_files``; ``lines`` has ``file_id``, ``line`` and usually
``line_no``. A record is a non-blank line of a test or train file. A unit is one engine within one file.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from spoolwatch.scaling.lookup import (
    lookup_join,
    broadcast_or_salted_join,
    estimate_total_bytes,
)
from spoolwatch.scaling.ordered import block_id_sql, with_running_aggregates
from spoolwatch.scaling.ranking import first_per_group
from spoolwatch.schemas import RECORD_FIELDS, UNIT_KEY
from spoolwatch.sources.storage import materialize_and_measure

TEST, TRAIN = "test", "train"
TELEMETRY_KINDS = (TEST, TRAIN)

# Engine id offset between consecutive files, and the record limit for a capped ingest.
ID_STRIDE = 1000
INGEST_CAP = 50_000

# Initial file batch size and its growth factor when counting records for a capped ingest.
_FIRST_FILES, _WIDENING = 16, 8

IS_RECORD = r"line RLIKE r'\S'"

# Fast path: most lines contain only plain decimals and spaces, and are too short to overflow a double.
_IS_PLAIN = r"octet_length(line) < 309 AND line RLIKE r'\A[-+.0123456789 ]*\r?\z'"

# Other lines are normalised to space-separated numbers, with "?" for each field that is not a finite number.
# Invalid characters are masked first, since the cast would otherwise accept literals such as NaN, 1f and 0x1p3.
_MASKED_FIELDS = (
    r"regexp_extract_all(regexp_replace(line, r'[^-+.0-9eE\s]', '?'), r'\S+', 0)"
)
_NUMBERS = (
    f"try_cast(slice({_MASKED_FIELDS}, 1, {len(RECORD_FIELDS) + 1}) AS ARRAY<DOUBLE>)"
)
_NORMALIZED_LINE = (
    f"replace(array_join(CAST({_NUMBERS} AS ARRAY<STRING>), ' ', '?'), 'Infinity', '?')"
)


def telemetry_files(
    files: DataFrame, kinds: Sequence[str] = TELEMETRY_KINDS
) -> DataFrame:
    """Filter the manifest to files of the given kinds."""
    return files.filter(col("kind").isin(*kinds))


def id_offsets(files: DataFrame, stride: int = ID_STRIDE) -> DataFrame:
    """Compute each telemetry file's ``id_offset`` as ``stride`` times its zero-based position by ``file_id``."""
    file_ids = telemetry_files(files).select("file_id")
    offsets = with_running_aggregates(
        file_ids, [], "file_id", {"id_offset": (F.sum, f"{stride}L")}, inclusive=False
    )
    return offsets.fillna({"id_offset": 0})


def line_fields() -> Column:
    """Split ``line`` on whitespace into ``fields``, of which only finite decimals can be cast to double.

    If a line has extra fields, at least one is kept. The generator stops Catalyst from inlining the split into
    every filter on a field, and keeps the generated code per column small enough for the JVM to compile.
    """
    normalized_sql = rf"IF({_IS_PLAIN}, replace(line, '\r'), {_NORMALIZED_LINE})"
    return F.expr(
        f"explode(array(array_remove(split({normalized_sql}, ' '), ''))) AS fields"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with 26 typed columns and drop blank lines.

    Fields that are missing or not finite decimals become null. ``unit_no`` and ``cycle`` are truncated toward
    zero and become null if they overflow a 32-bit integer.
    """
    passthrough_columns = [name for name in lines.columns if name != "line"]
    field_exprs = {
        name: f"try_cast(get(fields, {index}) AS DOUBLE)"
        for index, name in enumerate(RECORD_FIELDS)
    }
    field_exprs["unit_no"] = f"bigint(try_cast({field_exprs['unit_no']} AS INT))"
    field_exprs["cycle"] = f"try_cast({field_exprs['cycle']} AS INT)"
    return (
        lines.select(*passthrough_columns, line_fields())
        .filter("size(fields) > 0")
        .selectExpr(
            *passthrough_columns,
            *(f"{expr} AS {name}" for name, expr in field_exprs.items()),
        )
    )


def scan_records(
    files: DataFrame, lines: DataFrame, kinds: Sequence[str] = TELEMETRY_KINDS
) -> DataFrame:
    """Return all records, including duplicates, with their file's ``kind`` and ``subset``."""
    file_metadata = telemetry_files(files, kinds).select("file_id", "kind", "subset")
    return lookup_join(parse_lines(lines), file_metadata, ["file_id"])


def engine_records(
    files: DataFrame, lines: DataFrame, stride: int = ID_STRIDE
) -> DataFrame:
    """Return all records with a fleet-wide ``engine_id``, computed as the unit number plus the file's offset."""
    records = lookup_join(parse_lines(lines), id_offsets(files, stride), ["file_id"])
    return records.withColumn("engine_id", F.expr("unit_no + id_offset")).drop(
        "id_offset"
    )


def take_first_record_lines(
    files: DataFrame, lines: DataFrame, limit: int = INGEST_CAP
) -> DataFrame:
    """Return the lines of the first ``limit`` records in file and line order, numbered by ``record_no``.

    A top-k would shuffle ``limit`` lines from every task to a single partition. Instead, records are counted
    per block of lines, and only blocks that start before the limit are re-read and numbered. Files far beyond
    the limit are never read.
    """
    record_lines = lines.filter(IS_RECORD).withColumn(
        "block", F.expr(block_id_sql("line_no"))
    )
    sizes = _block_sizes(telemetry_files(files).select("file_id"), record_lines, limit)
    running_totals = with_running_aggregates(
        sizes,
        [],
        "struct(file_id, block)",
        {"end": (F.sum, "count")},
        block=block_id_sql("file_id"),
    )
    offsets = running_totals.selectExpr(
        "file_id", "block", "end - count AS before"
    ).filter(f"before < {limit}")
    offsets, max_file_id, size_bytes = materialize_and_measure(
        offsets, F.max("file_id"), estimate_total_bytes(offsets)
    )
    candidates = record_lines.filter(col("file_id") <= lit(max_file_id))
    block_window = Window.partitionBy("file_id", "block").orderBy("line_no")
    return (
        broadcast_or_salted_join(
            candidates, offsets, size_bytes, ["file_id", "block"], "inner"
        )
        .withColumn("record_no", col("before") + row_number().over(block_window))
        .filter(f"record_no <= {limit}")
        .drop("block", "before")
    )


def _block_sizes(
    file_ids: DataFrame, record_lines: DataFrame, records_needed: int
) -> DataFrame:
    """Count records per block in growing batches of files until ``records_needed`` is reached or no files remain."""
    batch_results = []
    batch_size = _FIRST_FILES
    is_pending = lit(True)
    while True:
        batch = file_ids.filter(is_pending).orderBy("file_id").limit(batch_size)
        min_id, max_id, file_count = batch.selectExpr(
            "min(file_id)", "max(file_id)", "count(*)"
        ).first()
        sizes = (
            record_lines.filter(col("file_id").between(min_id, max_id))
            .groupBy("file_id", "block")
            .count()
        )
        sizes, record_count = materialize_and_measure(
            sizes.join(file_ids, "file_id", "left_semi"), F.sum("count")
        )
        batch_results.append(sizes)
        records_needed -= record_count or 0
        if records_needed <= 0 or file_count < batch_size:
            return reduce(DataFrame.union, batch_results)
        batch_size = _WIDENING * batch_size
        is_pending = col("file_id") > max_id


def get_latest_records(records: DataFrame) -> DataFrame:
    """Deduplicate records by unit and cycle, keeping the highest ``line_no``. Records with null keys are dropped."""
    key = [*UNIT_KEY, "cycle"]
    return first_per_group(records.dropna(subset=key), key, [desc("line_no")]).drop(
        "line_no"
    )


def unit_ages(records: DataFrame, *file_columns: str) -> DataFrame:
    """Return each unit's highest cycle as ``last_cycle``, along with the given file-level columns."""
    valid_records = records.dropna(subset=["unit_no", "cycle"])
    return valid_records.groupBy(*UNIT_KEY, *file_columns).agg(
        F.max("cycle").alias("last_cycle")
    )
