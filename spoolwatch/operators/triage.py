"""Identify engines that need inspection: unhealthy engines, stale engines and those with sustained anomalies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, collect_list, desc, lit

from spoolwatch.functions.numbers import finite_or_null
from spoolwatch.functions.times import HOUR, micros_between
from spoolwatch.operators.health import engine_health
from spoolwatch.operators.readings import HAS_ENGINE, HAS_KEY
from spoolwatch.policy import DEFAULT_POLICY, HEALTHY, HealthPolicy
from spoolwatch.scaling.ordered import find_consecutive_runs
from spoolwatch.scaling.ranking import top_n, top_n_per_group
from spoolwatch.schemas import READING_KEY


def attention_list(
    silver: DataFrame,
    policy: HealthPolicy = DEFAULT_POLICY,
    limit: int = 100,
    recent_cycles: int = 30,
) -> DataFrame:
    """Return the top ``limit`` unhealthy engines, ranked by their number of recent anomalous cycles."""
    unhealthy = engine_health(silver.filter(HAS_ENGINE), policy).filter(
        f"health_status != '{HEALTHY}'"
    )
    anomalous_cycles = (
        silver.filter(HAS_KEY)
        .filter(policy.is_anomaly())
        .select(*READING_KEY)
        .distinct()
    )
    # Only an engine's latest N anomalous cycles can fall within its last N cycles.
    latest_anomalies = (
        top_n_per_group(anomalous_cycles, ["engine_id"], [desc("cycle")], recent_cycles)
        .groupBy("engine_id")
        .agg(collect_list("cycle").alias("cycles"))
    )
    recent_count_sql = (
        f"array_size(filter(cycles, cycle -> cycle > latest_cycle - {recent_cycles}L))"
    )
    scored = unhealthy.join(latest_anomalies, "engine_id", "left").selectExpr(
        "engine_id",
        "health_status",
        "latest_cycle",
        f"coalesce({recent_count_sql}, 0L) AS recent_anomalous_cycles",
        "total_anomaly_count",
    )
    return top_n(
        scored,
        [desc("recent_anomalous_cycles"), desc("total_anomaly_count"), "engine_id"],
        limit,
    )


def silent_engines(
    silver: DataFrame,
    pending: DataFrame,
    policy: HealthPolicy = DEFAULT_POLICY,
    threshold_hours: int = 24,
) -> DataFrame:
    """Find engines that lag the latest stored reading by over ``threshold_hours`` and have no ``pending`` reading."""
    return (
        engine_health(silver.filter(HAS_ENGINE), policy)
        .withColumn("newest", silver.agg(F.max("processed_at")).scalar())
        .withColumn("silence", micros_between("last_processed_at", "newest"))
        .filter(f"silence > {threshold_hours * HOUR}")
        .join(pending.select("engine_id").distinct(), "engine_id", "left_anti")
        .selectExpr(
            "engine_id",
            "last_processed_at",
            f"silence div {HOUR} AS silent_hours",
            "latest_cycle",
            "health_status",
        )
    )


def anomaly_episodes(
    silver: DataFrame, policy: HealthPolicy = DEFAULT_POLICY, min_cycles: int = 3
) -> DataFrame:
    """Find runs of consecutive anomalous cycles. A run is ``ongoing`` if it ends at the engine's latest cycle."""
    readings = silver.filter(HAS_KEY)
    cycles = readings.groupBy(*READING_KEY).agg(
        bool_or(policy.is_anomaly()).alias("anomalous"),
        F.max(finite_or_null("temperature_sensor")).alias("peak_temperature"),
    )
    runs = find_consecutive_runs(
        cycles.filter("anomalous"), ["engine_id"], "cycle", "peak_temperature"
    )
    # Including run_end in the join key avoids skew from engines with long histories.
    latest_cycles = readings.groupBy("engine_id").agg(
        F.max("cycle").alias("run_end"), lit(True).alias("ongoing")
    )
    return (
        runs.filter(f"run_length >= {min_cycles}")
        .join(latest_cycles, ["engine_id", "run_end"], "left")
        .selectExpr(
            "engine_id",
            "run_start AS first_cycle",
            "run_end AS last_cycle",
            "run_length AS cycle_count",
            "peak_temperature",
            "ongoing IS TRUE AS ongoing",
        )
    )
