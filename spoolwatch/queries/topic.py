"""Batch queries that decode and audit the current contents of the telemetry topic."""

from pyspark.sql import DataFrame, SparkSession

from spoolwatch.operators import repeats, topic_audit
from spoolwatch.operators.messages import TOP_LEVEL_FIELDS, decode
from spoolwatch.operators.readings import decode_readings
from spoolwatch.queries import sql
from spoolwatch.schemas import MESSAGE_KEY, READING_COLUMNS, SENSOR_COLUMNS
from spoolwatch.sources.dataset import Dataset


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message into columns for its keys, settings and all 21 sensors."""
    return decode(Dataset(spark, data_dir).topic.read()).drop(
        "sent_at", "value", "readable"
    )


MESSAGE_DECODE_SQL = f"""
    WITH {sql.MESSAGES_CTE} SELECT partition_id, log_offset, {", ".join([*TOP_LEVEL_FIELDS, *SENSOR_COLUMNS])} FROM messages
"""


def sensor_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every message to the silver reading columns: keys, settings and the four monitored sensors."""
    return decode_readings(Dataset(spark, data_dir).topic.read()).select(
        *MESSAGE_KEY, *READING_COLUMNS
    )


SENSOR_PROJECTION_SQL = f"""
    WITH {sql.MESSAGES_CTE} SELECT partition_id, log_offset, {", ".join(READING_COLUMNS)} FROM messages
"""


def message_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the message count and first and last timestamps for each payload field and JSON type."""
    return topic_audit.audit_fields(Dataset(spark, data_dir).topic.read())


MESSAGE_FIELD_AUDIT_SQL = f"""
    WITH {sql.MESSAGES_CTE}, objects AS (
        SELECT sent_at, 'top' AS place, body FROM bodies
        UNION ALL
        SELECT sent_at, 'sensors', json_extract(body, '$.sensors') FROM bodies
        WHERE json_type(body, '$.sensors') = 'OBJECT'
    )
    SELECT place, member.key AS field_name,
           CASE WHEN member.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
                WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_type,
           count(*) AS message_count, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
           IF(place = 'top', member.key IN {(*TOP_LEVEL_FIELDS, "sensors")}, member.key IN {SENSOR_COLUMNS}) AS known_field
    FROM objects, json_each(body) AS member GROUP BY ALL
"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets and late messages per partition."""
    return topic_audit.audit_offsets(Dataset(spark, data_dir).topic.read())


TOPIC_OFFSET_AUDIT_SQL = """
    WITH ordered AS (
        SELECT partition_id, log_offset, log_offset - lag(log_offset) OVER arrival AS step,
               epoch_us(max(sent_at) OVER arrival) - epoch_us(sent_at) AS delay
        FROM topic_messages WINDOW arrival AS (PARTITION BY partition_id ORDER BY log_offset)
    )
    SELECT partition_id, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
           count(*) AS message_count, last_offset - first_offset + 1 - message_count AS missing_offsets,
           count(*) FILTER (step > 1) AS gap_count, count(*) FILTER (delay > 60000000) AS late_count,
           max(delay) AS max_lag_micros
    FROM ordered GROUP BY partition_id
"""


def topic_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each engine's silver-only, topic-only, matching and conflicting cycles."""
    dataset = Dataset(spark, data_dir)
    return repeats.reconcile(dataset.silver, decode_readings(dataset.topic.read()))


TOPIC_SILVER_RECONCILIATION_SQL = f"""
    WITH {sql.MESSAGES_CTE}, sides AS (
        SELECT engine_id, cycle, {sql.MONITORED_COLUMNS_SQL}, 1 AS side FROM silver_readings
        UNION ALL SELECT engine_id, cycle, {sql.MONITORED_COLUMNS_SQL}, 2 FROM messages
    ), cycles AS (
        SELECT engine_id, bit_or(side) AS found, count(DISTINCT ({sql.MONITORED_COLUMNS_SQL})) AS variants
        FROM sides WHERE {sql.HAS_READING_KEY} GROUP BY engine_id, cycle
    )
    SELECT engine_id, count(*) FILTER (found = 1) AS silver_only, count(*) FILTER (found = 2) AS topic_only,
           count(*) FILTER (found = 3 AND variants = 1) AS matching,
           count(*) FILTER (found = 3 AND variants > 1) AS conflicting
    FROM cycles GROUP BY engine_id
"""
