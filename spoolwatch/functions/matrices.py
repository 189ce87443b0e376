"""Small square matrices stored as row-major array columns, so per-group models can be computed in Spark."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Treat a covariance matrix as singular if at most this fraction of a column's variance is unexplained by the others.
SINGULARITY_TOLERANCE = 1e-11


def covariance_matrix(columns: Sequence[str]) -> Column:
    """Aggregate the columns into their sample covariance matrix."""
    entries = (
        f"covar_samp({min(a, b)}, {max(a, b)})" for a in columns for b in columns
    )
    return expr(f"array({', '.join(entries)})")


def inverse_covariance(matrix: str, size: int) -> Column:
    """Invert a covariance matrix by Gauss-Jordan elimination. Return null if it is singular."""
    row, column = f"(i div {size})", f"(i % {size})"
    pivot_index = f"k * {size + 1}"
    pivot_row_entry = f"m[k * {size} + {column}]"
    pivot_column_entry = f"m[{row} * {size} + k]"
    return expr(f"""
        aggregate(sequence(0, {size - 1}), {matrix}, (m, k) ->
            CASE WHEN m[{pivot_index}] > {SINGULARITY_TOLERANCE} * {matrix}[{pivot_index}] THEN transform(m, (x, i) ->
                CASE WHEN i = {pivot_index} THEN 1 / x
                     WHEN {row} = k THEN x / m[{pivot_index}]
                     WHEN {column} = k THEN -x / m[{pivot_index}]
                     ELSE x - {pivot_column_entry} * {pivot_row_entry} / m[{pivot_index}] END)
            END)
    """)


def matrix_times_vector(matrix: str, vector: str, size: int) -> Column:
    """Multiply a matrix by a vector stored as an array."""
    dot_products = (
        " + ".join(f"{matrix}[{i * size + j}] * {vector}[{j}]" for j in range(size))
        for i in range(size)
    )
    return expr(f"array({', '.join(dot_products)})")


def quadratic_form(matrix: str, columns: Sequence[str]) -> Column:
    """Compute ``v' M v``, unrolled term by term so that it compiles to plain arithmetic."""
    terms = (
        f"({a}) * ({b}) * {matrix}[{i * len(columns) + j}]"
        for i, a in enumerate(columns)
        for j, b in enumerate(columns)
    )
    return expr(" + ".join(terms))
