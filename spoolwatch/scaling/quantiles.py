"""Exact quantiles for groups of any size. Values must be finite and keys non-null."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from spoolwatch.scaling.lookup import split_by_group_size
from spoolwatch.sources.storage import materialize

# Bucket values into blocks that match to about five significant digits, with IDs in value order at any magnitude.
# The ID is non-nullable, so the join adds no null filter and both uses of the counts share one shuffle.
_VALUE_BLOCK_SQL = (
    "coalesce(bigint(signum(value)) * floor((log2(abs(value)) + 1100) * 262144), 0)"
)


def compute_weighted_quantiles(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles per group from ``value`` and ``count`` columns.

    Counts over narrow value blocks identify the blocks containing the target ranks; only those are sorted. The
    result has one column per quantile, plus the group's ``value_count``.
    """
    ranks = {
        name: f"{probability}D * (value_count - 1)"
        for name, probability in quantiles.items()
    }
    contains_rank = " OR ".join(
        f"(ceil({rank}) >= below AND floor({rank}) < below + size)"
        for rank in ranks.values()
    )
    blocked_df = counts.withColumn("_block", expr(_VALUE_BLOCK_SQL))
    running_window = Window.partitionBy(*keys).orderBy("_block")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target_blocks = (
        blocked_df.groupBy(*keys, "_block")
        .agg(expr("sum(count) AS size"))
        .withColumn("below", F.sum("size").over(running_window) - col("size"))
        .withColumn("value_count", F.sum("size").over(group_window))
        .filter(contains_rank)
    )

    def interpolation_sql(rank: str) -> str:
        lower = f"min(value) FILTER (WHERE reached > floor({rank}))"
        upper = f"min(value) FILTER (WHERE reached > ceil({rank}))"
        fraction = f"({rank} - floor({rank}))"
        return f"IF({lower} = {upper}, {lower}, (1 - {fraction}) * {lower} + {fraction} * {upper})"

    block_window = Window.partitionBy(*keys, "_block").orderBy("value")
    return (
        blocked_df.join(target_blocks, [*keys, "_block"])
        .withColumn("reached", col("below") + F.sum("count").over(block_window))
        .groupBy(*keys, "value_count")
        .agg(
            *(
                expr(f"{interpolation_sql(rank)} AS {name}")
                for name, rank in ranks.items()
            )
        )
    )


def compute_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute exact medians of several columns per group, handling many small groups and a few very large ones."""
    small_groups, large_groups = split_by_group_size(df, keys)
    median_exprs = (
        f"{c}[(size({c}) - 1) div 2] / 2 + {c}[size({c}) div 2] / 2 AS {c}"
        for c in columns
    )
    result = (
        small_groups.groupBy(*keys)
        .agg(*(expr(f"sort_array(collect_list({c})) AS {c}") for c in columns))
        .selectExpr(*keys, *median_exprs)
    )
    if large_groups is None:
        return result
    unpivoted_df = large_groups.unpivot(list(keys), list(columns), "name", "value")
    counts = materialize(unpivoted_df.groupBy(*keys, "name", "value").count())
    column_medians = compute_weighted_quantiles(
        counts, [*keys, "name"], {"median": 0.5}
    )
    return result.unionByName(
        column_medians.groupBy(*keys).pivot("name", list(columns)).max("median")
    )
