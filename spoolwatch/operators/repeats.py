"""Deduplicate and reconcile readings that were stored or sent more than once, and measure their impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from spoolwatch.functions.cycle_sets import cycle_mask, cycle_word_index
from spoolwatch.operators.readings import HAS_KEY
from spoolwatch.policy import DEFAULT_POLICY, HealthPolicy
from spoolwatch.schemas import (
    MONITORED_SENSORS,
    READING_KEY,
    SETTING_COLUMNS,
    SILVER_COLUMNS,
)


def deduplicate(silver: DataFrame) -> DataFrame:
    """Return one reading per engine and cycle with its ``copy_count``. Readings with null keys are dropped.

    The latest reading is kept, with ties broken by the greatest values, so the result is independent of row order.
    """
    precedence_sql = ", ".join(
        ("processed_at", *MONITORED_SENSORS, *SETTING_COLUMNS, "anomaly_status")
    )
    return (
        silver.filter(HAS_KEY)
        .groupBy(*READING_KEY)
        .agg(
            expr(f"max(struct({precedence_sql})) AS winner"),
            count("*").alias("copy_count"),
        )
        .select("*", "winner.*")
        .selectExpr(*SILVER_COLUMNS, "copy_count")
    )


def replay_impact(
    silver: DataFrame, policy: HealthPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return engines that have duplicate cycles, with their status both including and excluding duplicates."""
    is_anomaly = policy.is_anomaly()
    return (
        silver.filter(HAS_KEY)
        .groupBy("engine_id", cycle_word_index())
        .agg(
            count("*").alias("readings"),
            count_if(is_anomaly).alias("anomalies"),
            cycle_mask().alias("present"),
            cycle_mask(is_anomaly).alias("anomalous"),
            F.max("temperature_sensor").alias("peak"),
        )
        .groupBy("engine_id")
        .agg(
            expr("sum(readings) AS total_records"),
            expr("sum(bit_count(present)) AS distinct_cycles"),
            expr("sum(anomalies) AS anomaly_count"),
            expr("coalesce(sum(bit_count(anomalous)), 0) AS anomalous_cycles"),
            expr("max(peak) AS peak"),
        )
        .filter("total_records > distinct_cycles")
        .withColumn("status_as_stored", policy.status("anomaly_count", "peak"))
        .withColumn("status_without_repeats", policy.status("anomalous_cycles", "peak"))
        .drop("peak")
    )


def reconcile(silver: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count each engine's silver-only, incoming-only, matching and conflicting cycles."""
    columns = (*READING_KEY, *MONITORED_SENSORS)
    combined = silver.selectExpr(*columns, "true AS stored").union(
        incoming.selectExpr(*columns, "false")
    )
    # Compare the sensors as a struct so that null equals null and NaN equals NaN.
    sensors_sql = f"struct({', '.join(MONITORED_SENSORS)})"
    return (
        combined.filter(HAS_KEY)
        .groupBy(*READING_KEY)
        .agg(
            expr("any(stored) AS in_silver"),
            expr("any(NOT stored) AS in_topic"),
            expr(f"min({sensors_sql}) = max({sensors_sql}) AS agree"),
        )
        .groupBy("engine_id")
        .agg(
            expr("count_if(NOT in_topic) AS silver_only"),
            expr("count_if(NOT in_silver) AS topic_only"),
            expr("count_if(in_silver AND in_topic AND agree) AS matching"),
            expr("count_if(in_silver AND in_topic AND NOT agree) AS conflicting"),
        )
    )
