"""Build the dashboard reports from the gold and silver tables."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from spoolwatch.errors import GoldEmptyError
from spoolwatch.operators.reports import build_dashboard_reports
from spoolwatch.plans.refresh import read_gold
from spoolwatch.policy import DEFAULT_POLICY, HealthPolicy
from spoolwatch.sources.tables import read_silver, replace_table


def open_reports(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    policy: HealthPolicy = DEFAULT_POLICY,
    engine_id: int | None = None,
    *,
    gold_is_current: bool = False,
) -> dict[str, DataFrame]:
    """Return the reports as lazy DataFrames. Missing tables are treated as empty."""
    gold = read_gold(spark, gold_path, policy, missing_ok=True)
    silver = read_silver(spark, silver_path, missing_ok=True)
    return build_dashboard_reports(
        gold, silver, policy, engine_id, gold_is_current=gold_is_current
    )


def refresh_reports(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    reports_path: str,
    policy: HealthPolicy = DEFAULT_POLICY,
    engine_id: int | None = None,
    *,
    gold_is_current: bool = False,
) -> DataFrame:
    """Concurrently overwrite one table per report under ``reports_path`` and return the written row counts."""
    reports = open_reports(
        spark,
        silver_path,
        gold_path,
        policy,
        engine_id,
        gold_is_current=gold_is_current,
    )
    with ThreadPoolExecutor(len(reports)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(spark)(replace_table),
                df,
                f"{reports_path}/{name}",
            )
            for name, df in reports.items()
        }
    return count_report_rows(
        {name: future.result() for name, future in futures.items()}
    )


def serve_reports(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    reports_path: str,
    policy: HealthPolicy = DEFAULT_POLICY,
    engine_id: int | None = None,
) -> DataFrame:
    """Refresh reports from the existing tables. Silver is optional; missing or empty gold fails before any write."""
    if read_gold(spark, gold_path, policy, missing_ok=True).isEmpty():
        raise GoldEmptyError(f"gold is not available yet: {gold_path}")
    return refresh_reports(
        spark, silver_path, gold_path, reports_path, policy, engine_id
    )


def count_report_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each ``report``."""
    row_counts = (
        df.select(lit(name).alias("report"), expr("count(*) AS row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, row_counts)
