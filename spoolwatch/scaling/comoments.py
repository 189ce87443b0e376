"""Single-pass means, variances and covariances of many columns per group.

Twenty-one columns produce hundreds of pairs, too many for aggregation codegen, so each task reduces its
rows with matrix products and Spark merges the partial aggregates. Values are scaled by powers of two before they are
squared, so that no finite input overflows; within a task, long doubles hold the unscaled sums.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_GROUPS_IN_MEMORY = 1000
_SUMMARY_SCHEMA = """
    key BIGINT, a INT, b INT, n DOUBLE, product DOUBLE,
    mean_a DOUBLE, square_a DOUBLE, low_a DOUBLE, high_a DOUBLE, exponent_a INT,
    mean_b DOUBLE, square_b DOUBLE, low_b DOUBLE, high_b DOUBLE, exponent_b INT
"""


def compute_comoments(
    df: DataFrame,
    group_column: str,
    columns: Sequence[str],
    *,
    complete_only: bool = False,
) -> DataFrame:
    """Compute co-moments per group and pair of zero-based column indices ``a <= b``, over pairwise-complete rows.

    ``group_column`` must hold non-null integers. ``n`` is the row count; ``mean_a`` and ``mean_b`` are the means;
    ``square_a``, ``square_b`` and ``product`` are sums of squares and cross-products of deviations from those means,
    in units of ``2**exponent_a`` and ``2**exponent_b``; ``varies`` is true if both columns have more than one
    distinct value. With ``complete_only``, rows with any missing value are skipped.
    """
    summarise = partial(_summarise_batches, complete_only=complete_only)
    summaries_df = df.selectExpr(f"bigint({group_column})", *columns).mapInArrow(
        summarise, _SUMMARY_SCHEMA
    )
    pair_window = Window.partitionBy("key", "a", "b")
    scale_a, scale_b = (
        F.pow(
            2.0, col(f"exponent_{side}") - F.max(f"exponent_{side}").over(pair_window)
        )
        for side in "ab"
    )
    scale_factors = {
        "mean_a": scale_a,
        "mean_b": scale_b,
        "square_a": scale_a * scale_a,
        "square_b": scale_b * scale_b,
        "product": scale_a * scale_b,
    }
    summaries_df = summaries_df.withColumns(
        {name: col(name) * factor for name, factor in scale_factors.items()}
    )
    total_count = F.sum("n").over(pair_window)
    mean_deltas = {
        f"shift_{side}": col(f"mean_{side}")
        - try_divide(expr(f"sum(n * mean_{side})").over(pair_window), total_count)
        for side in "ab"
    }
    return (
        summaries_df.withColumns(mean_deltas)
        .groupBy("key", "a", "b")
        .agg(
            expr("bigint(sum(n)) AS n"),
            expr(
                "try_divide(sum(n * mean_a), sum(n)) * pow(2, max(exponent_a)) AS mean_a"
            ),
            expr(
                "try_divide(sum(n * mean_b), sum(n)) * pow(2, max(exponent_b)) AS mean_b"
            ),
            expr("max(exponent_a) AS exponent_a"),
            expr("max(exponent_b) AS exponent_b"),
            expr("sum(square_a + n * shift_a * shift_a) AS square_a"),
            expr("sum(square_b + n * shift_b * shift_b) AS square_b"),
            expr("sum(product + n * shift_a * shift_b) AS product"),
            expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS varies"),
        )
        .withColumnRenamed("key", group_column)
    )


def compute_pooled_scatter(moments_df: DataFrame, num_columns: int) -> np.ndarray:
    """Return the scatter matrix summed over all groups, as long doubles. Constant columns give exact zeros."""
    exponent = expr("exponent_a + exponent_b")
    products_df = moments_df.filter("varies").withColumn(
        "common", F.max(exponent).over(Window.partitionBy("a", "b"))
    )
    product_sum = F.sum(col("product") * F.pow(2.0, exponent - col("common")))
    scatter = np.zeros((num_columns, num_columns), np.longdouble)
    for a, b, common_exponent, product in (
        products_df.groupBy("a", "b", "common").agg(product_sum).collect()
    ):
        scatter[a, b] = scatter[b, a] = np.ldexp(
            np.longdouble(product), common_exponent
        )
    return scatter


def _binary_exponents(magnitudes: np.ndarray) -> np.ndarray:
    """Return ``floor(log2(x))`` for each magnitude, after clamping it to at least the smallest normal float."""
    return np.frexp(np.maximum(magnitudes, np.finfo(float).tiny))[1] - 1


class _ComomentSummary(NamedTuple):
    """Square matrices whose entry ``[a, b]`` summarises column ``a`` over rows where ``a`` and ``b`` are non-null."""

    n: np.ndarray
    product: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> _ComomentSummary:
        """Summarise rows that share the same null mask."""
        valid_mask = ~np.isnan(values[0])
        pair_mask = np.outer(valid_mask, valid_mask)
        scales = np.ldexp(1.0, _binary_exponents(np.abs(values).max(axis=0)))
        scaled = values / scales
        mean = scaled[0] + (scaled - scaled[0]).mean(axis=0)
        centred = scaled - mean
        scales = scales.astype(np.longdouble)
        mean = mean * scales
        product = centred.T @ centred * np.outer(scales, scales)
        return cls(
            n=np.where(pair_mask, float(len(values)), 0.0),
            product=np.where(pair_mask, product, 0.0),
            mean=np.where(pair_mask, mean[:, None], 0.0),
            square=np.where(pair_mask, product.diagonal()[:, None], 0.0),
            low=np.where(pair_mask, values.min(axis=0)[:, None], np.inf),
            high=np.where(pair_mask, values.max(axis=0)[:, None], -np.inf),
        )

    def merge(self, other: _ComomentSummary) -> _ComomentSummary:
        """Merge two summaries, avoiding the catastrophic cancellation of raw sums of squares."""
        n = self.n + other.n
        other_weight = other.n / np.maximum(n, 1.0)
        delta = other.mean - self.mean
        return _ComomentSummary(
            n=n,
            product=self.product
            + other.product
            + self.n * other_weight * delta * delta.T,
            mean=self.mean + other_weight * delta,
            square=self.square + other.square + self.n * other_weight * delta * delta,
            low=np.minimum(self.low, other.low),
            high=np.maximum(self.high, other.high),
        )

    def to_rows(self, key: int) -> pa.RecordBatch:
        """Convert the summary to a record batch with one row per pair of columns."""
        a, b = (index.astype(np.int32) for index in np.triu_indices(len(self.n)))
        exponent = _binary_exponents(np.maximum(-self.low, self.high))
        scale = np.ldexp(np.longdouble(1), exponent)
        scaled = (
            self.product / (scale * scale.T),
            self.mean / scale,
            self.square / scale**2,
        )
        product, mean, square = (matrix.astype(float) for matrix in scaled)
        column_stats = {
            "mean": mean,
            "square": square,
            "low": self.low,
            "high": self.high,
            "exponent": exponent,
        }
        columns = {
            "key": np.full(len(a), key),
            "a": a,
            "b": b,
            "n": self.n[a, b],
            "product": product[a, b],
        }
        for side, indices in (("a", (a, b)), ("b", (b, a))):
            columns |= {
                f"{name}_{side}": matrix[indices]
                for name, matrix in column_stats.items()
            }
        return pa.RecordBatch.from_pydict(columns)


def _split_by_group_and_null_mask(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray]]:
    """Split a batch into one matrix per group key and null mask."""
    keys, *columns = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
    values = np.column_stack(columns).astype(float, copy=False)
    sort_keys = np.column_stack([keys, np.packbits(np.isnan(values), axis=1)])
    order = np.lexsort(sort_keys.T)
    boundaries = np.flatnonzero(np.diff(sort_keys[order], axis=0).any(axis=1)) + 1
    for row_indices in np.split(order, boundaries):
        yield keys[row_indices[0]], values[row_indices]


def _summarise_batches(
    batches: Iterator[pa.RecordBatch], *, complete_only: bool
) -> Iterator[pa.RecordBatch]:
    summaries: dict[int, _ComomentSummary] = {}
    for batch in batches:
        for key, values in _split_by_group_and_null_mask(batch):
            if complete_only and np.isnan(values[0]).any():
                continue
            summary = _ComomentSummary.of(values)
            summaries[key] = (
                summaries[key].merge(summary) if key in summaries else summary
            )
            if len(summaries) > _MAX_GROUPS_IN_MEMORY:
                oldest_key = next(iter(summaries))
                yield summaries.pop(oldest_key).to_rows(oldest_key)
    for key, summary in summaries.items():
        yield summary.to_rows(key)
