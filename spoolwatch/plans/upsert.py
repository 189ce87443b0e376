"""Upsert messages into a silver table keyed by engine and cycle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from spoolwatch.operators.readings import HAS_KEY, decode_readings, to_silver
from spoolwatch.operators.repeats import deduplicate
from spoolwatch.policy import DEFAULT_POLICY, HealthPolicy
from spoolwatch.scaling.ranking import first_per_group
from spoolwatch.schemas import READING_KEY, SILVER_SCHEMA
from spoolwatch.sources.keyed_table import KeyedTable

# Identifies a reading's source message, with fields in precedence order. Null for rows from the initial load.
_ORIGIN_TYPE = (
    "STRUCT<sent_at: TIMESTAMP_NTZ, partition_id: BIGINT, log_offset: BIGINT>"
)
_SCHEMA = f"{SILVER_SCHEMA}, origin {_ORIGIN_TYPE}, merge_action STRING"


def load_keyed_silver(silver: DataFrame, path: str) -> KeyedTable:
    """Initialize a keyed table with the latest stored reading per key. An existing table is left unchanged."""
    table = KeyedTable.create(silver.sparkSession, path, _SCHEMA, READING_KEY)
    if not table.latest_version():
        initial_metadata = {
            "origin": lit(None).cast(_ORIGIN_TYPE),
            "merge_action": lit("KEPT"),
        }
        table.upsert(deduplicate(silver).withColumns(initial_metadata), version=1)
    return table


def merge_messages(
    table: KeyedTable, messages: DataFrame, policy: HealthPolicy = DEFAULT_POLICY
) -> None:
    """Upsert new and resent readings, writing only the changed rows.

    A message supersedes the initial load and any message sent earlier, so merges are idempotent and
    order-independent. ``merge_action`` records how each key differs from the initial load.
    """
    version = table.latest_version()
    origin_sql = "struct(sent_at, partition_id, log_offset) AS origin"
    readings = to_silver(
        decode_readings(messages).filter(HAS_KEY), policy, keep=[origin_sql]
    )
    existing = table.read(version).selectExpr(
        *READING_KEY, "origin AS stored_origin", "merge_action AS action"
    )
    changes = (
        first_per_group(readings, READING_KEY, [desc("origin")])
        .join(existing, list(READING_KEY), "left")
        .filter("stored_origin IS NULL OR origin > stored_origin")
        .withColumn(
            "merge_action",
            expr("IF(action IN ('KEPT', 'REPLACED'), 'REPLACED', 'INSERTED')"),
        )
    )
    table.upsert(changes, version + 1)
