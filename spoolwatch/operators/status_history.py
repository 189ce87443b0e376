"""Health status transitions over each engine's history.

A status can only worsen, and it is final once the critical anomaly threshold is exceeded. Regardless of history
length, a few dozen events at most determine every transition under the default policy, so only those are sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, window

from spoolwatch.operators.readings import HAS_ENGINE, rename_monitored_sensors
from spoolwatch.operators.records import get_latest_records, unit_ages
from spoolwatch.policy import (
    CRITICAL,
    DEFAULT_POLICY,
    HEALTHY,
    STATUSES,
    HealthPolicy,
    count_column,
)
from spoolwatch.scaling.ordered import with_running_aggregates
from spoolwatch.scaling.ranking import top_n_per_group
from spoolwatch.schemas import MONITORED_SENSORS, UNIT_KEY
from spoolwatch.sources.storage import materialize

# How often gold is refreshed.
REFRESH_INTERVAL = "15 minutes"


def to_status_events(
    readings: DataFrame, keys: Sequence[str], order_col: Column, policy: HealthPolicy
) -> DataFrame:
    """Map each reading to an event with ``anomalies`` (0 or 1), ``peak`` (temperature) and ``at`` (time or cycle)."""
    anomalies = policy.is_anomaly().cast("long").alias("anomalies")
    return readings.select(
        *keys, order_col.alias("at"), anomalies, expr("temperature_sensor AS peak")
    )


def select_transition_candidates(
    events: DataFrame, keys: Sequence[str], policy: HealthPolicy
) -> DataFrame:
    """Select the events per key that can trigger a status transition, now or after more events are added.

    Candidates are the earliest anomalous events, the first normal event, and the first normal but overheated event.
    """
    aggregated = events.groupBy(
        *keys,
        expr("IF(anomalies > 0, at, NULL) AS anomalous_at"),
        (expr("anomalies = 0") & policy.is_overheated("peak")).alias("only_overheated"),
    ).agg(
        expr("min(at) AS at"),
        expr("sum(anomalies) AS anomalies"),
        expr("max(peak) AS peak"),
    )
    anomalies_to_critical = policy.critical_anomalies + 1
    return top_n_per_group(aggregated, keys, ["at"], anomalies_to_critical + 2).select(
        *keys, "at", "anomalies", "peak"
    )


def with_status(
    candidates: DataFrame, keys: Sequence[str], policy: HealthPolicy
) -> DataFrame:
    """Add the cumulative ``anomaly_count``, the ``status`` and the ``previous_status`` as of each event."""
    running_window = Window.partitionBy(*keys).orderBy("at")
    running_aggs = {
        "anomaly_count": F.sum("anomalies").over(running_window),
        "highest": F.max("peak").over(running_window),
    }
    return (
        candidates.withColumns(running_aggs)
        .withColumn("status", policy.status("anomaly_count", "highest"))
        .withColumn("previous_status", lag("status").over(running_window))
        .drop("highest")
    )


def detect_status_changes(
    readings: DataFrame, keys: Sequence[str], order_col: Column, policy: HealthPolicy
) -> DataFrame:
    """Return one row per key and status held, where ``at`` is the time or cycle at which the status began."""
    candidates = select_transition_candidates(
        to_status_events(readings, keys, order_col, policy), keys, policy
    )
    return with_status(candidates, keys, policy).filter(
        "status IS DISTINCT FROM previous_status"
    )


def build_health_status_history(
    silver: DataFrame, policy: HealthPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Build the SCD Type 2 status history of each engine. The current status has a null ``valid_to``."""
    changes = detect_status_changes(
        silver.filter(HAS_ENGINE), ["engine_id"], col("processed_at"), policy
    )
    return changes.selectExpr(
        "engine_id",
        "status AS health_status",
        "at AS valid_from",
        "lead(at) OVER (PARTITION BY engine_id ORDER BY at) AS valid_to",
        "anomaly_count",
    )


def fleet_health_by_refresh(
    silver: DataFrame,
    policy: HealthPolicy = DEFAULT_POLICY,
    interval: str = REFRESH_INTERVAL,
) -> DataFrame:
    """Compute the fleet totals as of the end of each refresh interval that has readings.

    Each transition moves one engine between two status counts, so running sums avoid re-aggregating per refresh.
    """
    readings = silver.withColumn("at", window("processed_at", interval).end)
    status_by_column = {count_column(status): status for status in STATUSES}
    status_deltas = detect_status_changes(
        readings, ["engine_id"], col("at"), policy
    ).selectExpr(
        "at",
        *(
            f"int(status = '{s}') - int(previous_status <=> '{s}') AS {c}"
            for c, s in status_by_column.items()
        ),
    )
    metric_cols = ["total_records", *status_by_column]
    deltas = (
        readings.selectExpr("at", "1 AS total_records")
        .unionByName(status_deltas, allowMissingColumns=True)
        .groupBy(expr("at AS refresh_at"))
        .agg(*(expr(f"sum({name}) AS {name}") for name in metric_cols))
    )
    return with_running_aggregates(
        deltas,
        [],
        "refresh_at",
        {name: (F.sum, name) for name in metric_cols},
        block="year(refresh_at)",
    )


def compute_alert_lead_time(
    records: DataFrame, policy: HealthPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute how many cycles before failure the policy would have alerted for each run-to-failure unit."""
    readings = materialize(
        rename_monitored_sensors(get_latest_records(records)).select(
            *UNIT_KEY, "cycle", *MONITORED_SENSORS
        )
    )
    alerts = (
        detect_status_changes(readings, UNIT_KEY, col("cycle"), policy)
        .groupBy(*UNIT_KEY)
        .agg(
            expr(f"min(at) FILTER (WHERE status != '{HEALTHY}') AS warning_cycle"),
            expr(f"min(at) FILTER (WHERE status = '{CRITICAL}') AS critical_cycle"),
        )
    )
    return alerts.join(unit_ages(readings), list(UNIT_KEY)).selectExpr(
        *UNIT_KEY,
        "last_cycle AS failure_cycle",
        "warning_cycle",
        "critical_cycle",
        "bigint(last_cycle) - warning_cycle AS warning_lead",
        "bigint(last_cycle) - critical_cycle AS critical_lead",
    )
