"""Daily metrics aggregated by processing date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, hll_sketch_agg, when

from spoolwatch.functions.numbers import is_finite
from spoolwatch.operators.readings import HAS_KEY
from spoolwatch.policy import DEFAULT_POLICY, HealthPolicy
from spoolwatch.schemas import MONITORED_SENSORS

# 2 ** 14 registers give HyperLogLog a standard error of about 0.8%.
_SKETCH_BITS = 14


def with_processed_date(silver: DataFrame) -> DataFrame:
    """Add ``processed_date``, the UTC date on which a reading was ingested."""
    return silver.withColumn("processed_date", expr("date(processed_at)"))


def describe_days(readings: DataFrame) -> DataFrame:
    """Compute daily volume, time range and data quality metrics. ``readings`` must include ``processed_date``."""
    by_date = readings.groupBy("processed_date")
    row_stats = by_date.agg(
        expr("count(*) AS row_count"),
        expr("count(DISTINCT engine_id) AS engine_count"),
        expr(f"count_if(NOT ({HAS_KEY})) AS null_key_rows"),
        count_if(~is_finite(*MONITORED_SENSORS)).alias("bad_sensor_rows"),
    )
    # A separate aggregation is cheaper than combining two distinct counts, which would triple the rows.
    batch_stats = by_date.agg(
        expr("count(DISTINCT processed_at) AS batch_count"),
        expr("min(processed_at) AS first_processed_at"),
        expr("max(processed_at) AS last_processed_at"),
    )
    return row_stats.join(batch_stats, "processed_date").select(
        "processed_date",
        "row_count",
        "engine_count",
        "batch_count",
        "null_key_rows",
        "bad_sensor_rows",
        "first_processed_at",
        "last_processed_at",
    )


def active_engines(
    silver: DataFrame, policy: HealthPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate distinct active and anomalous engines per day, and active engines over the trailing 7 days.

    Readings are scanned once; the 7-day count is computed by merging the daily HyperLogLog sketches.
    """
    daily_sketches = (
        with_processed_date(silver)
        .groupBy("processed_date")
        .agg(
            count("*").alias("readings"),
            hll_sketch_agg("engine_id", _SKETCH_BITS).alias("active"),
            hll_sketch_agg(
                when(policy.is_anomaly(), col("engine_id")), _SKETCH_BITS
            ).alias("anomalous"),
        )
    )
    return (
        daily_sketches.withColumn("days_ago", expr("explode(sequence(0, 6))"))
        .groupBy(expr("date_add(processed_date, days_ago) AS processed_date"))
        .agg(
            expr("max(readings) FILTER (WHERE days_ago = 0) AS reading_count"),
            expr(
                "max(hll_sketch_estimate(active)) FILTER (WHERE days_ago = 0) AS active_engines"
            ),
            expr(
                "max(hll_sketch_estimate(anomalous)) FILTER (WHERE days_ago = 0) AS anomalous_engines"
            ),
            expr("hll_sketch_estimate(hll_union_agg(active)) AS active_engines_7d"),
        )
        .filter("reading_count IS NOT NULL")
    )
