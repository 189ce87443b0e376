"""Raise an alert when incoming messages worsen an engine's health status.

The alert table has one row per engine, holding the events that determine its status (``moments``) and the
alerts derived from them. Each batch merges its anomalies into the affected engines' events and recomputes their
alerts. A late message can therefore change an alert's timestamp, or retract a warning if that status was skipped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from spoolwatch.operators.readings import HAS_ENGINE, decode_readings
from spoolwatch.operators.status_history import (
    select_transition_candidates,
    to_status_events,
    with_status,
)
from spoolwatch.policy import DEFAULT_POLICY, HEALTHY, HealthPolicy
from spoolwatch.scaling.lookup import build_key_filter
from spoolwatch.sources.keyed_table import KeyedTable
from spoolwatch.sources.tables import write_if_absent
from spoolwatch.streaming.sinks import (
    StreamRun,
    cached,
    for_each_batch,
    init_keyed_output,
)

_KEY = ["engine_id"]
_SCHEMA = """
    engine_id BIGINT,
    moments ARRAY<STRUCT<at: TIMESTAMP_NTZ, anomalies: BIGINT, peak: DOUBLE>>,
    alerts ARRAY<STRUCT<
        new_status: STRING, previous_status: STRING, alert_at: TIMESTAMP_NTZ, anomaly_count: BIGINT>>
"""

# An engine's history is aggregated into a single event that sorts before all messages.
_HISTORY_SENTINEL_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def start_status_alerts(
    messages: DataFrame,
    silver: DataFrame,
    path: str,
    config: StreamRun,
    policy: HealthPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Maintain per-engine alerts. Initial statuses are computed from silver on the first run."""
    history = write_if_absent(
        messages.sparkSession,
        f"{config.checkpoint}/history",
        lambda: _aggregate_history(silver, policy),
    )
    table = init_keyed_output(messages.sparkSession, path, _SCHEMA, _KEY, config)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            key_filter = build_key_filter(batch, "engine_id")
            stored_events = key_filter(history).unionByName(
                table.read(batch_id, key_filter).selectExpr(
                    "engine_id", "inline(moments)"
                )
            )
            table.upsert(
                _build_engine_state(stored_events.unionByName(batch), policy),
                batch_id + 1,
            )

    incoming_events = to_status_events(
        decode_readings(messages).filter(HAS_ENGINE), _KEY, col("sent_at"), policy
    )
    return for_each_batch(
        _filter_alert_events(incoming_events, policy), process_batch, config
    )


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`start_status_alerts` as one row per engine and status transition."""
    return KeyedTable.open(spark, path).read().selectExpr("engine_id", "inline(alerts)")


def _filter_alert_events(events: DataFrame, policy: HealthPolicy) -> DataFrame:
    return events.filter(expr("anomalies > 0") | policy.is_overheated("peak"))


def _aggregate_history(silver: DataFrame, policy: HealthPolicy) -> DataFrame:
    events = _filter_alert_events(
        to_status_events(
            silver.filter(HAS_ENGINE), _KEY, expr(_HISTORY_SENTINEL_TIMESTAMP), policy
        ),
        policy,
    )
    totals = events.groupBy("engine_id", "at").agg(
        expr("sum(anomalies) AS anomalies"), expr("max(peak) AS peak")
    )
    return totals.orderBy("engine_id")


def _build_engine_state(events: DataFrame, policy: HealthPolicy) -> DataFrame:
    alert_sql = (
        "struct(status AS new_status, previous_status, at AS alert_at, anomaly_count)"
    )
    return (
        with_status(select_transition_candidates(events, _KEY, policy), _KEY, policy)
        .fillna({"previous_status": HEALTHY})
        .filter(f"at > {_HISTORY_SENTINEL_TIMESTAMP}")
        .groupBy("engine_id")
        .agg(
            expr("collect_list(struct(at, anomalies, peak)) AS moments"),
            expr(
                f"collect_list({alert_sql}) FILTER (WHERE status != previous_status) AS alerts"
            ),
        )
    )
