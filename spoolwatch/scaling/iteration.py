"""Iterative per-group model fitting that runs entirely in Spark."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct

from spoolwatch.scaling.lookup import lookup_join, split_by_group_size
from spoolwatch.sources.storage import materialize_and_measure

_PASSES_PER_JOB = 100


@dataclass(frozen=True)
class IterationSpec:
    """SQL expressions for an iterative fit. The state is a struct with a boolean convergence flag ``settled``.

    ``start`` aggregates a group's rows, each exposed as ``item``, into the initial state.
    ``terms`` are summed over the items in every iteration and may reference ``state``. ``update`` computes the next
    state from ``state`` and those ``sums``.
    """

    start: str
    terms: Mapping[str, str]
    update: str


def iterate_until_converged(
    df: DataFrame, group_keys: Sequence[str], spec: IterationSpec
) -> DataFrame:
    """Iterate until every group converges and return the group keys and the fields of the final state.

    Groups that fit in a task run many iterations within one job. Larger groups stay distributed and need one
    job per iteration. ``df`` is read repeatedly, so it should be materialized.
    """
    value_columns = [name for name in df.columns if name not in group_keys]
    items_df = df.select(
        struct(*group_keys).alias("key"), struct(*value_columns).alias("item")
    )
    small_groups_df, large_groups_df = split_by_group_size(items_df, ["key"])
    states_df = _iterate_in_tasks(small_groups_df, spec)
    if large_groups_df is not None:
        states_df = states_df.unionByName(_iterate_across_tasks(large_groups_df, spec))
    return states_df.select("key.*", "state.*").drop("settled")


def _materialize_states(states_df: DataFrame) -> tuple[DataFrame, int]:
    return materialize_and_measure(states_df, expr("count_if(NOT state.settled)"))


def _iterate_in_tasks(items_df: DataFrame, spec: IterationSpec) -> DataFrame:
    initial_sums_sql = ", ".join(f"0D AS {name}" for name in spec.terms)
    updated_sums_sql = ", ".join(
        f"sums.{name} + ({term}) AS {name}" for name, term in spec.terms.items()
    )
    next_state = expr(f"""
        aggregate(sequence(1, {_PASSES_PER_JOB}), state, (state, pass) -> IF(state.settled, state,
            aggregate(items, struct({initial_sums_sql}), (sums, item) -> struct({updated_sums_sql}), sums -> {spec.update})))
    """)
    states_df = items_df.groupBy("key").agg(
        collect_list("item").alias("items"), expr(spec.start).alias("state")
    )
    while True:
        states_df, unconverged_count = _materialize_states(
            states_df.withColumn("state", next_state)
        )
        if not unconverged_count:
            return states_df.drop("items")


def _iterate_across_tasks(items_df: DataFrame, spec: IterationSpec) -> DataFrame:
    sums_sql = ", ".join(
        f"double(sum({term})) AS {name}" for name, term in spec.terms.items()
    )
    states_df, unconverged_count = _materialize_states(
        items_df.groupBy("key").agg(expr(spec.start).alias("state"))
    )
    while unconverged_count:
        updated_df = (
            lookup_join(items_df, states_df.filter("NOT state.settled"), ["key"])
            .groupBy("key", "state")
            .agg(expr(f"struct({sums_sql}) AS sums"))
            .select("key", expr(spec.update).alias("state"))
        )
        states_df, unconverged_count = _materialize_states(
            states_df.filter("state.settled").unionByName(updated_df)
        )
    return states_df
