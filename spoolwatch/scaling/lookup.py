"""Broadcast and salted joins for keys that may be heavily skewed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, desc, expr, xxhash64
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from spoolwatch.sources.storage import materialize_and_measure

# Session config: the maximum size in bytes of a broadcast table.
BROADCAST_BYTES_SETTING = "spark.spoolwatch.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# Session config: the maximum number of rows per group that a task may hold in memory.
GROUP_ROWS_SETTING = "spark.spoolwatch.groupRows"
DEFAULT_GROUP_ROWS = 100_000

# Maximum number of keys to salt, most frequent first. Any other key holds less than 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000

# Maximum number of keys to inline in an IN predicate, which is pushed down to the scan.
_MAX_FILTER_KEYS = 5000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a batch or streaming DataFrame to a smaller lookup table.

    The lookup table is materialized and sized first. It is broadcast if small; otherwise :func:`salted_join` is used.
    """
    lookup_df, size_bytes = materialize_and_measure(
        lookup_df, estimate_total_bytes(lookup_df)
    )
    return broadcast_or_salted_join(df, lookup_df, size_bytes, join_keys, how)


def build_key_filter(df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a table to the values in the integer column ``key`` of ``df``.

    Small key sets use an IN predicate, which skips most of a table stored in key order. Large ones use a semi join.
    """
    keys_df = df.select(key).dropna().distinct()
    key_literals = [f"{value}L" for (value,) in keys_df.take(_MAX_FILTER_KEYS + 1)]
    if len(key_literals) <= _MAX_FILTER_KEYS:
        return lambda target_df: target_df.filter(
            f"{key} IN ({', '.join(key_literals)})" if key_literals else "false"
        )
    size_bytes = keys_df.agg(estimate_total_bytes(keys_df)).first()[0]
    return lambda target_df: broadcast_or_salted_join(
        target_df, keys_df, size_bytes, [key], "left_semi"
    )


def get_max_group_rows(df: DataFrame) -> int:
    """Return the maximum number of rows per group that a task may hold in memory."""
    return _get_int_setting(df, GROUP_ROWS_SETTING, DEFAULT_GROUP_ROWS)


def split_by_group_size(
    df: DataFrame, group_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in a task's memory and oversized groups (``None`` if there are none)."""
    large_keys_df = (
        df.groupBy(*group_keys)
        .count()
        .filter(f"count > {get_max_group_rows(df)}")
        .drop("count")
    )
    large_keys_df, size_bytes = materialize_and_measure(
        large_keys_df, estimate_total_bytes(large_keys_df)
    )
    if not size_bytes:
        return df, None
    return broadcast_or_salted_join(
        df, large_keys_df, size_bytes, group_keys, "left_anti"
    ), broadcast_or_salted_join(df, large_keys_df, size_bytes, group_keys, "left_semi")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    size_bytes: int,
    join_keys: Sequence[str],
    how: str,
) -> DataFrame:
    """Join as in :func:`lookup_join`, given a known upper bound ``size_bytes`` on the lookup table's size."""
    if size_bytes <= _get_int_setting(
        df, BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES
    ):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``df``. The lookup table must have few rows per key.

    Rows are counted per key first. A hot key gets one salt for every task that its rows would fill, and only hot
    keys' lookup rows are replicated. The salt derives from the input partition ID, which spreads even identical rows.
    A stream's keys cannot be counted in advance, so streaming input is joined without salting.
    """
    if not df.isStreaming:
        hot_keys_df, hot_key_count = materialize_and_measure(
            _find_hot_keys(df, join_keys), count("*")
        )
        if hot_key_count:
            key_types = [df.schema[key].dataType for key in join_keys]
            salted_df = _with_salt(
                df,
                join_keys,
                key_types,
                hot_keys_df,
                "spark_partition_id() % coalesce(_salts, 1L)",
            )
            replicated_df = _with_salt(
                lookup_df,
                join_keys,
                key_types,
                hot_keys_df,
                "explode(sequence(0L, coalesce(_salts, 1L) - 1))",
            )
            return salted_df.join(
                replicated_df.hint("merge"), [*join_keys, "_salt"], how
            ).drop("_salt")
    return df.join(lookup_df.hint("merge"), list(join_keys), how)


def _find_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key with too many rows for one task. The result is at most 1.6 MB."""
    return (
        df.groupBy(xxhash64(*join_keys).alias("_key"))
        .agg(expr(f"ceil(count(*) / {get_max_group_rows(df)}) AS _salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), "_key")
        .limit(_MAX_HOT_KEYS)
    )


def _with_salt(
    df: DataFrame,
    join_keys: Sequence[str],
    key_types: list[DataType],
    hot_keys_df: DataFrame,
    salt_sql: str,
) -> DataFrame:
    hashed_df = df.withColumn(
        "_key",
        xxhash64(
            *(
                col(key).try_cast(data_type)
                for key, data_type in zip(join_keys, key_types)
            )
        ),
    )
    return (
        hashed_df.join(broadcast(hot_keys_df), "_key", "left")
        .withColumn("_salt", expr(salt_sql))
        .drop("_key", "_salts")
    )


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    row_size_sql = " + ".join(
        _byte_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return expr(f"coalesce(sum(8 + {row_size_sql}), 0)")


def _get_int_setting(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))


def _byte_size_sql(value_sql: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's in-memory size: an 8-byte word plus any variable-length or nested data."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({value_sql}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _byte_size_sql(f"{value_sql}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        element_size_sql = _byte_size_sql("element", data_type.elementType)
        return f"24L + coalesce(aggregate({value_sql}, 0L, (total, element) -> total + {element_size_sql}), 0)"
    return "8L"
