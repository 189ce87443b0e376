"""Validation and bucketing expressions for numeric measurements."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when


def is_finite(*columns: str) -> Column:
    """Return true if none of the values is null, NaN or infinite. The result is never null."""
    return expr(
        " AND ".join(f"(abs({column}) < double('inf')) IS TRUE" for column in columns)
    )


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(column), expr(column))


def regime(setting: str = "op_setting_1") -> Column:
    """Return the operating regime: the setting rounded to the nearest integer, with ties away from zero.

    Subtracting two truncated values is exact and avoids the decimal arithmetic of the built-in ``round``.
    The result is null if the setting is not finite or would overflow the integer cast.
    """
    return expr(
        f"CASE WHEN abs({setting}) < pow(2, 62) THEN bigint(2 * {setting}) - bigint({setting}) END"
    )


def floor_to_multiple(column: str, width: int) -> Column:
    """Round an integer down to a multiple of ``width`` and return it as a long."""
    return expr(f"bigint({column}) - pmod({column}, {width})")
