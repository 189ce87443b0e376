"""Rebuild gold from silver, validating first so that bad input never destroys the existing gold table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spoolwatch.errors import GoldEmptyError, SilverEmptyError, SilverMissingError
from spoolwatch.functions.times import processing_timestamp
from spoolwatch.operators.health import engine_health, gold_schema
from spoolwatch.plans.retention import Archive
from spoolwatch.policy import DEFAULT_POLICY, HealthPolicy
from spoolwatch.sources.storage import StoragePath, materialize
from spoolwatch.sources.tables import (
    contains_parquet,
    read_silver,
    read_table,
    require_disjoint_paths,
)


def read_gold(
    spark: SparkSession,
    path: str,
    policy: HealthPolicy = DEFAULT_POLICY,
    *,
    missing_ok: bool = False,
) -> DataFrame:
    """Read a gold table that was built with the given policy."""
    return read_table(spark, path, gold_schema(policy), missing_ok=missing_ok)


def check_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read silver, raising an error if it has no Parquet files or no rows."""
    silver = read_silver(spark, path, missing_ok=True)
    if not contains_parquet(silver):
        raise SilverMissingError(f"silver is missing or holds no Parquet file: {path}")
    if silver.isEmpty():
        raise SilverEmptyError(f"silver has no rows: {path}")
    return silver


def verify_gold(spark: SparkSession, path: str) -> int:
    """Return the gold row count, raising an error if the table is missing or empty."""
    row_count = read_gold(spark, path, missing_ok=True).count()
    if not row_count:
        raise GoldEmptyError(f"gold has no rows: {path}")
    return row_count


def write_gold(
    silver: DataFrame,
    path: str,
    policy: HealthPolicy = DEFAULT_POLICY,
    now: datetime | None = None,
    archive: Archive | None = None,
) -> None:
    """Overwrite gold with timestamped health aggregates of silver and the optional archive.

    The result is materialized before an existing table is overwritten, so gold is unavailable only for a short copy.
    """
    health = (
        engine_health(silver, policy)
        if archive is None
        else archive.lifetime_health(silver, policy)
    )
    gold = health.withColumn("analytics_updated_at", processing_timestamp(now))
    if StoragePath(silver.sparkSession, path).exists():
        gold = materialize(gold)
    gold.write.parquet(path, mode="overwrite")


def refresh_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    policy: HealthPolicy = DEFAULT_POLICY,
    now: datetime | None = None,
    archive: Archive | None = None,
) -> int:
    """Validate silver, rebuild and verify gold, and return the gold row count."""
    require_disjoint_paths(spark, silver_path, gold_path)
    if archive is not None:
        require_disjoint_paths(spark, archive.path, gold_path)
    write_gold(check_silver(spark, silver_path), gold_path, policy, now, archive)
    return verify_gold(spark, gold_path)
