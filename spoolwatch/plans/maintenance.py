"""Silver maintenance jobs: deduplication, relabeling and compaction by date. None modifies its input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr

from spoolwatch.errors import RowCountError
from spoolwatch.operators.daily import with_processed_date
from spoolwatch.operators.readings import HAS_KEY
from spoolwatch.operators.repeats import deduplicate
from spoolwatch.policy import DEFAULT_POLICY, HealthPolicy
from spoolwatch.sources.tables import create_table, read_table


def deduplicate_silver(
    silver: DataFrame, target_path: str, quarantine_path: str
) -> DataFrame:
    """Write and return one reading per engine and cycle, quarantining readings with a missing key."""
    create_table(silver.filter(f"NOT ({HAS_KEY})"), quarantine_path)
    return create_table(deduplicate(silver), target_path)


def relabel_silver(
    silver: DataFrame, target_path: str, policy: HealthPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Write a copy relabeled with the policy and return counts by date, stored label and new label."""
    create_table(silver.withColumn("anomaly_status", policy.label()), target_path)
    return (
        with_processed_date(silver)
        .groupBy(
            "processed_date",
            expr("anomaly_status AS stored_label"),
            policy.label().alias("new_label"),
        )
        .agg(
            count("*").alias("reading_count"),
            count_distinct("engine_id").alias("engine_count"),
        )
        .withColumn("changed", expr("stored_label != new_label"))
    )


def compact_silver(silver: DataFrame, target_path: str) -> DataFrame:
    """Compact the readings into large files partitioned by date and return the full target table.

    Only partitions present in the input are overwritten, and their row counts are validated against it.
    Rebalancing writes a small partition as one file and splits a large one across multiple tasks.
    """
    readings = with_processed_date(silver)
    writer = readings.hint("rebalance", "processed_date").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(target_path, mode="overwrite", partitionBy="processed_date")
    compacted = read_table(
        silver.sparkSession, target_path, readings.schema, missing_ok=True
    )
    row_counts = [df.groupBy("processed_date").count() for df in (readings, compacted)]
    mismatch = row_counts[0].subtract(row_counts[1]).first()
    if mismatch is not None:
        raise RowCountError(
            f"{target_path} should hold {mismatch['count']} rows of {mismatch[0]}"
        )
    return compacted
