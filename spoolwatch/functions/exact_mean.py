"""A deterministic mean, rounded to two decimal places and independent of partitioning and merge order.

Floating-point sums depend on the order of addition, which can change the result at a rounding tie. Decimal sums
are exact but several times slower. Instead, each value's shortest decimal representation is split into integer
components that are summed separately:

* ``hundredths``: the only component needed for a typical value with two decimal places;
* ``fine`` and ``finest``: the next two groups of eight decimal places, for the few values that have them;
* ``large`` and ``largest``: the two groups of six digits from 1e8 upwards, for values of that magnitude.

NaN and infinities are summed in ``extremes`` and follow floating-point semantics. So do magnitudes of 1e20 or more,
where adjacent doubles are more than 16,000 apart. All partial aggregates, including the count, merge by addition.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_SIX_PLACES, _EIGHT_PLACES = 10**6, 10**8


def partial_mean_aggregates(column: str) -> list[Column]:
    """Return the additive partial aggregates used by :func:`rounded_mean`."""
    count, hundredths, fine, finest, large, largest, extremes = (
        _partial_aggregate_names(column)
    )
    is_small = f"abs({column}) < 1e8D"
    is_extreme = f"abs({column}) >= 1e20D"
    rounded_hundredths = f"rint({column} * 100)"
    use_fast_path = f"{is_small} AND {rounded_hundredths} / 100 = {column}"
    decimal_value = f"try_cast({column} AS DECIMAL(38, 18))"
    high_part = f"IF({is_small}, NULL, {decimal_value} div {_EIGHT_PLACES})"
    low_part = f"({decimal_value} % {_EIGHT_PLACES} * 100)"
    remainder = (
        f"IF({use_fast_path}, NULL, bigint({low_part} % 1 * {_EIGHT_PLACES**2}))"
    )
    return [
        expr(f"count({column}) AS {count}"),
        expr(
            f"sum(IF({use_fast_path}, bigint({rounded_hundredths}), bigint({low_part}))) AS {hundredths}"
        ),
        expr(f"sum({remainder} div {_EIGHT_PLACES}) AS {fine}"),
        expr(f"sum({remainder} % {_EIGHT_PLACES}) AS {finest}"),
        expr(f"sum({high_part} % {_SIX_PLACES}) AS {large}"),
        expr(f"sum({high_part} div {_SIX_PLACES}) AS {largest}"),
        expr(f"sum(IF({is_extreme}, {column}, NULL)) AS {extremes}"),
    ]


def rounded_mean(column: str) -> Column:
    """Compute the mean from partial aggregates, rounded half up to two decimal places; null if there are no values."""
    count, hundredths, fine, finest, large, largest, extremes = (
        _partial_aggregate_names(column)
    )
    low_part = f"(coalesce({hundredths}, 0) + coalesce({fine} * 1e-8BD + {finest} * 1e-16BD, 0))"
    high_part = f"CAST({largest} * {_SIX_PLACES}BD + {large} AS DECIMAL(22, 0)) * {100 * _EIGHT_PLACES}BD"
    total = f"(CAST(coalesce({high_part}, 0) AS DECIMAL(37, 6)) + CAST({low_part} AS DECIMAL(37, 6)))"
    return expr(f"""
        CASE WHEN {extremes} IS NOT NULL THEN round(({extremes} + double({total}) / 100) / {count}, 2)
             WHEN {large} IS NOT NULL THEN double(round({total} / {count}) * 0.01BD)
             WHEN {count} > 0 THEN double(round({low_part} / {count})) / 100 END
    """)


def _partial_aggregate_names(column: str) -> list[str]:
    return [
        f"{column}_{suffix}"
        for suffix in (
            "values",
            "hundredths",
            "fine",
            "finest",
            "large",
            "largest",
            "extremes",
        )
    ]
