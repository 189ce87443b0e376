"""Skew-resistant ordered computations per key that avoid processing an entire key in one task.

Each key's rows are split into blocks of adjacent positions, and windows run within a block. State from earlier
blocks is passed in as a few extra rows. Only summaries or boundary rows, a few per block, are ever grouped by
the key alone; for 32-bit positions such as cycles, their number has a fixed upper bound.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, expr, lag, lead

BLOCK_BITS = 12

# An aggregate function that can merge its own partial results (F.sum, F.min or F.max), and its input SQL expression.
AggregateSpec = tuple[Callable[[str], Column], str]


def block_id_sql(position: str, bits: int = BLOCK_BITS) -> str:
    """Return SQL for the block ID of an integer position, with ``2 ** bits`` positions per block."""
    return f"shiftright(bigint({position}), {bits})"


def preceding_blocks_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over block summaries that covers the key's blocks before the current ``_block``."""
    return (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    agg_specs: Mapping[str, AggregateSpec],
    *,
    inclusive: bool = True,
    block: str | None = None,
) -> DataFrame:
    """Add running aggregates per key, including the current row only if ``inclusive``.

    ``position`` is a non-null integer, unique within a key; negate it for descending order. ``block`` overrides
    the default block expression and must sort in the same order as the positions. Each block starts with a seed
    row that holds the aggregates of all preceding blocks.
    """
    inputs = {name: expr(input_sql) for name, (_, input_sql) in agg_specs.items()}
    blocked_df = df.withColumns(
        {
            "_position": expr(position),
            "_block": expr(block or block_id_sql(position)),
            **inputs,
        }
    )
    aggregates = {name: agg_fn(name) for name, (agg_fn, _) in agg_specs.items()}
    preceding_window = preceding_blocks_window(keys)
    seed_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .withColumns(
            {
                name: aggregate.over(preceding_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter(" OR ".join(f"{name} IS NOT NULL" for name in agg_specs))
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(asc_nulls_first("_position"))
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        blocked_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumns(
            {
                name: aggregate.over(running_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter("_position IS NOT NULL")
        .drop("_position", "_block")
    )


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    reach: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
    *,
    previous_row: bool = False,
) -> DataFrame:
    """Add window columns that look back at most ``reach`` positions.

    ``position`` is a non-null integer, unique within a key. ``columns`` receives the ordered window. The
    last ``reach`` positions of each block are replicated into the next. With ``previous_row``, the window also
    includes the preceding row regardless of the gap, at the cost of a second pass. In that mode, if the input
    is already partitioned by key and block, only the rows at block boundaries are shuffled.
    """
    bits = max(BLOCK_BITS, reach.bit_length() + 3)
    if previous_row:
        return _with_lookback_over_gaps(df, keys, position, reach, columns, bits)
    source_block = block_id_sql("_position", bits)
    last_block = block_id_sql(f"_position + {reach}", bits)
    positioned_df = df.withColumn("_position", expr(f"bigint({position})"))
    blocked_df = positioned_df.withColumn(
        "_block", expr(f"explode(sequence({source_block}, {last_block}))")
    )
    window = Window.partitionBy(*keys, "_block").orderBy("_position")
    return (
        blocked_df.withColumns(columns(window))
        .filter(f"_block = {source_block}")
        .drop("_position", "_block")
    )


def _with_lookback_over_gaps(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    reach: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
    bits: int,
) -> DataFrame:
    """Compute lookback columns per block, using a per-key window over heads and tails for each block's head rows.

    A block's head is its first row and first ``reach`` positions; its tail is its last row and last ``reach`` positions.
    A head row's lookback falls entirely within that head or the preceding tail.
    """
    positioned_df = df.withColumn("_position", expr(f"bigint({position})")).filter(
        "_position IS NOT NULL"
    )
    blocked_df = positioned_df.withColumn(
        "_block", expr(block_id_sql("_position", bits))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_position")
    key_window = Window.partitionBy(*keys).orderBy("_position")
    is_first = lag("_position").over(block_window).isNull()
    is_last = lead("_position").over(block_window).isNull()
    near_start = expr(f"{block_id_sql(f'_position - {reach}', bits)} < _block")
    near_end = expr(f"{block_id_sql(f'_position + {reach}', bits)} > _block")
    flagged_df = blocked_df.withColumns(
        {"_head": is_first | near_start, "_tail": is_last | near_end}
    )
    body_df = flagged_df.withColumns(columns(block_window)).filter("NOT _head")
    head_df = (
        flagged_df.filter("_head OR _tail")
        .withColumns(columns(key_window))
        .filter("_head")
    )
    return body_df.unionByName(head_df).drop("_position", "_block", "_head", "_tail")


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], position: str, peak_col: str
) -> DataFrame:
    """Return maximal runs of consecutive positions per key: ``run_start``, ``run_end``, ``run_length`` and a peak.

    ``position`` is a non-null integer, unique within a key. Each run keeps the maximum of ``peak_col``.
    Runs are found per block; only segments that touch a block boundary are then merged across blocks.
    """

    def merge_segments(segments: DataFrame, partition_sql: str) -> DataFrame:
        # Gaps and islands: end position minus cumulative length is constant across the segments of a run.
        window = Window.partitionBy(*keys, "_part").orderBy("run_start")
        return (
            segments.withColumn("_part", expr(partition_sql))
            .withColumn("_run", col("run_end") - F.sum("run_length").over(window))
            .groupBy(*keys, "_part", "_run")
            .agg(
                expr("min(run_start) AS run_start"),
                expr("max(run_end) AS run_end"),
                expr("sum(run_length) AS run_length"),
                expr(f"max({peak_col}) AS {peak_col}"),
            )
            .drop("_part", "_run")
        )

    single_row_runs = df.selectExpr(
        *keys,
        f"{position} AS run_start",
        f"{position} AS run_end",
        "1L AS run_length",
        peak_col,
    )
    block = block_id_sql("run_start")
    is_interior = f"{block_id_sql('run_start - 1L')} = {block_id_sql('run_end + 1L')}"
    return merge_segments(
        merge_segments(single_row_runs, block),
        f"CASE WHEN {is_interior} THEN {block} END",
    )
