"""Per-engine tables updated from the topic on each micro-batch. Read them with ``KeyedTable.open(...).read()``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from spoolwatch.operators.health import engine_health
from spoolwatch.operators.readings import HAS_ENGINE, decode_readings
from spoolwatch.policy import DEFAULT_POLICY, HealthPolicy, count_column
from spoolwatch.schemas import MESSAGE_KEY, MONITORED_SENSORS
from spoolwatch.streaming.sinks import StreamRun, upsert_into_table


def start_live_health(
    messages: DataFrame,
    path: str,
    config: StreamRun,
    policy: HealthPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Maintain each engine's label counts and health status, using the same aggregation as the gold table."""
    readings = decode_readings(messages).withColumnRenamed("sent_at", "processed_at")
    health = engine_health(readings, policy).select(
        "engine_id",
        "total_records",
        "latest_cycle",
        *map(count_column, policy.labels),
        expr("last_processed_at AS last_sent_at"),
        "health_status",
    )
    return upsert_into_table(health, path, ["engine_id"], config)


def start_live_snapshot(
    messages: DataFrame,
    path: str,
    config: StreamRun,
    policy: HealthPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Maintain each engine's highest-cycle reading. Late or resent readings from earlier cycles never overwrite it."""
    ordering_sql = ", ".join(("cycle", "sent_at", *MESSAGE_KEY, *MONITORED_SENSORS))
    snapshot = (
        decode_readings(messages)
        .filter(HAS_ENGINE)
        .groupBy("engine_id")
        .agg(expr(f"max(struct({ordering_sql})) AS newest"))
        .select("engine_id", "newest.*")
        .select(
            "engine_id",
            "cycle",
            *MONITORED_SENSORS,
            policy.label().alias("anomaly_status"),
            "sent_at",
        )
    )
    return upsert_into_table(snapshot, path, ["engine_id"], config)
