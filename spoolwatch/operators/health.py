"""Aggregate readings into one health row per engine.

Aggregation has two steps: compute mergeable totals, then derive the gold columns from them. Full rebuilds,
daily merges and the live table share both steps, which keeps their results consistent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from spoolwatch.functions.exact_mean import partial_mean_aggregates, rounded_mean
from spoolwatch.policy import DEFAULT_POLICY, NORMAL, HealthPolicy, count_column

# Merge functions for non-additive totals. All other totals are summed.
_MERGE_AGGREGATES = {
    "first_cycle": "min",
    "latest_cycle": "max",
    "peak": "max",
    "last_processed_at": "max",
}


def gold_schema(policy: HealthPolicy = DEFAULT_POLICY) -> str:
    """Return the DDL schema of the stored gold table, with one count column per policy label."""
    count_fields = ", ".join(
        f"`{count_column(label)}` BIGINT" for label in policy.labels
    )
    return f"""
        engine_id BIGINT, total_records BIGINT, first_cycle INT, latest_cycle INT, avg_temperature DOUBLE,
        max_temperature DOUBLE, avg_pressure DOUBLE, avg_rpm DOUBLE, avg_fuel_flow DOUBLE, {count_fields},
        last_processed_at TIMESTAMP_NTZ, total_anomaly_count BIGINT, health_status STRING,
        analytics_updated_at TIMESTAMP_NTZ
    """


def engine_health(
    readings: DataFrame, policy: HealthPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute one health row per ``engine_id``, including null. Duplicates are counted; stored labels are ignored."""
    return finalize_health(health_totals(readings, policy), policy)


def health_totals(
    readings: DataFrame,
    policy: HealthPolicy = DEFAULT_POLICY,
    by: Sequence[str] = ("engine_id",),
) -> DataFrame:
    """Compute mergeable totals grouped by ``by``, which defaults to the engine.

    Every aggregate has a fixed size, so partial aggregation reduces hot keys before the shuffle.
    """
    label = col("label")
    return (
        readings.withColumn("label", policy.label())
        .groupBy(*by)
        .agg(
            expr("count(*) AS total_records"),
            expr("min(cycle) AS first_cycle"),
            expr("max(cycle) AS latest_cycle"),
            expr("max(temperature_sensor) AS peak"),
            expr("max(processed_at) AS last_processed_at"),
            *(
                count_if(label == name).alias(count_column(name))
                for name in policy.labels
            ),
            *partial_mean_aggregates("temperature_sensor"),
            *partial_mean_aggregates("pressure_sensor"),
            *partial_mean_aggregates("rpm_sensor"),
            *partial_mean_aggregates("fuel_flow_sensor"),
        )
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Merge partial totals into one row per engine."""
    agg_exprs = (
        f"{_MERGE_AGGREGATES.get(c, 'sum')}(`{c}`) AS `{c}`"
        for c in totals.columns
        if c != "engine_id"
    )
    return totals.groupBy("engine_id").agg(*map(expr, agg_exprs))


def finalize_health(
    totals: DataFrame, policy: HealthPolicy = DEFAULT_POLICY, keep: Sequence[str] = ()
) -> DataFrame:
    """Derive the gold columns from ``totals`` and append the passthrough columns in ``keep``."""
    anomaly_count_sql = f"total_records - {count_column(NORMAL)}"
    return totals.select(
        "engine_id",
        "total_records",
        "first_cycle",
        "latest_cycle",
        rounded_mean("temperature_sensor").alias("avg_temperature"),
        expr("round(peak, 2) AS max_temperature"),
        rounded_mean("pressure_sensor").alias("avg_pressure"),
        rounded_mean("rpm_sensor").alias("avg_rpm"),
        rounded_mean("fuel_flow_sensor").alias("avg_fuel_flow"),
        *map(count_column, policy.labels),
        "last_processed_at",
        expr(f"{anomaly_count_sql} AS total_anomaly_count"),
        policy.status(anomaly_count_sql, "peak").alias("health_status"),
        *keep,
    )


def compare_health(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each engine's status before and after a refresh, with its number of new readings."""
    previous = before.selectExpr(
        "engine_id AS known_id",
        "health_status AS previous_status",
        "total_records AS previous_records",
    )
    return after.join(previous, expr("engine_id <=> known_id"), "left").selectExpr(
        "engine_id",
        "previous_status",
        "health_status",
        "total_records",
        "total_records - coalesce(previous_records, 0) AS new_records",
        "total_anomaly_count",
    )
