"""Evaluate threshold rules against historical readings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    inline,
    lit,
    struct,
)

from spoolwatch.functions.numbers import regime
from spoolwatch.operators.distributions import normalize_to_sea_level
from spoolwatch.operators.health import engine_health
from spoolwatch.policy import COMPARISONS, DEFAULT_POLICY, NORMAL, HealthPolicy, Rule
from spoolwatch.schemas import MONITORED_SENSORS


def load_policies(rules: DataFrame) -> dict[str, HealthPolicy]:
    """Build one policy per ``rule_set``, skipping rules with an unsupported sensor or comparison.

    Rules are configuration, so they are all collected to the driver and embedded in the query.
    """
    rows = rules.orderBy("priority", "rule_id").collect()
    rule_sets: dict[str, list[Rule]] = {row.rule_set: [] for row in rows}
    for row in rows:
        if row.sensor in MONITORED_SENSORS and row.comparison in COMPARISONS:
            rule_sets[row.rule_set].append(
                Rule(row.sensor, row.comparison, row.threshold, row.label)
            )
    return {name: HealthPolicy(tuple(rule_set)) for name, rule_set in rule_sets.items()}


def backtest_policies(
    silver: DataFrame, policies: Mapping[str, HealthPolicy]
) -> DataFrame:
    """Count readings, engines and critical engines per policy and label in a single scan.

    Readings are pre-aggregated by engine and label combination before being exploded to one row per policy.
    """
    labels = [
        policy.label().alias(f"label_{i}") for i, policy in enumerate(policies.values())
    ]
    policy_results = array(
        *(
            struct(
                lit(name), expr(f"label_{i} AS label"), lit(policy.critical_anomalies)
            )
            for i, (name, policy) in enumerate(policies.items())
        )
    ).cast("ARRAY<STRUCT<rule_set: STRING, label: STRING, allowed: INT>>")
    anomaly_count = expr(f"sum(IF(label = '{NORMAL}', 0, readings))")
    return (
        silver.groupBy("engine_id", *labels)
        .count()
        .repartition("engine_id")
        .select("engine_id", "count", inline(policy_results))
        .groupBy("engine_id", "rule_set", "label", "allowed")
        .agg(F.sum("count").alias("readings"))
        .withColumn(
            "anomalies", anomaly_count.over(Window.partitionBy("engine_id", "rule_set"))
        )
        .groupBy("rule_set", "label")
        .agg(
            F.sum("readings").alias("reading_count"),
            count("engine_id").alias("engine_count"),
            expr(
                "count(engine_id) FILTER (WHERE anomalies > allowed) AS critical_engine_count"
            ),
        )
    )


def regime_adjusted_health(
    silver: DataFrame, policy: HealthPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the status for each non-null engine id, with and without adjusting for the operating regime.

    If there are no sea-level (ground run) readings to use as a baseline, the adjusted columns are null.
    """
    normalized = normalize_to_sea_level(silver)
    adjusted = engine_health(
        silver.limit(0) if normalized is None else normalized, policy
    ).selectExpr(
        "engine_id",
        "total_anomaly_count AS adjusted_anomaly_count",
        "health_status AS adjusted_status",
    )
    unadjusted = engine_health(silver, policy).select(
        "engine_id", "total_records", "total_anomaly_count", "health_status"
    )
    return unadjusted.filter("engine_id IS NOT NULL").join(
        adjusted, "engine_id", "left"
    )


def compute_overlap_by_regime(
    silver: DataFrame, policy: HealthPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count each combination of matching labels per regime, exposing overlaps that first-match labelling hides."""
    match_flags = {
        label: greatest(
            lit(False),
            *(rule.matches() for rule in policy.rules if rule.label == label),
        )
        for label in policy.anomaly_labels
    }
    regime_total = F.sum("reading_count").over(Window.partitionBy("regime"))
    return (
        silver.groupBy(
            regime().alias("regime"),
            *(flag.alias(label.lower()) for label, flag in match_flags.items()),
        )
        .agg(
            count("*").alias("reading_count"),
            count_distinct("engine_id").alias("engine_count"),
        )
        .withColumn("regime_share", col("reading_count") / regime_total)
    )
