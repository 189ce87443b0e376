"""End-to-end pipelines from the topic or from raw text files to a verified gold table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spoolwatch.operators.health import compare_health
from spoolwatch.plans.publish import publish_files
from spoolwatch.plans.refresh import read_gold, refresh_gold
from spoolwatch.plans.retention import Archive
from spoolwatch.policy import DEFAULT_POLICY, HealthPolicy
from spoolwatch.sources.storage import materialize
from spoolwatch.sources.topics import Topic
from spoolwatch.streaming.consumer import start_consumer
from spoolwatch.streaming.sinks import StreamRun


@dataclass(frozen=True)
class WarehousePaths:
    """Locations of the silver and gold tables, the silver stream's checkpoint and the optional silver archive."""

    silver: str
    gold: str
    checkpoint: str
    archive: Archive | None = None


def ingest_and_refresh(
    spark: SparkSession,
    topic: Topic,
    warehouse: WarehousePaths,
    policy: HealthPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Append the topic's unconsumed messages to silver, refresh gold and return the written gold table."""
    stream_config = StreamRun.backlog(warehouse.checkpoint)
    start_consumer(
        topic.stream(), warehouse.silver, stream_config, policy
    ).awaitTermination()
    refresh_gold(
        spark, warehouse.silver, warehouse.gold, policy, archive=warehouse.archive
    )
    return read_gold(spark, warehouse.gold, policy)


def ingest_and_compare_status(
    spark: SparkSession,
    topic: Topic,
    warehouse: WarehousePaths,
    policy: HealthPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Ingest the backlog and return each engine's status before and after the gold refresh."""
    previous_gold = materialize(
        read_gold(spark, warehouse.gold, policy, missing_ok=True)
    )
    return compare_health(
        previous_gold, ingest_and_refresh(spark, topic, warehouse, policy)
    )


def run_files_to_gold(
    files: DataFrame,
    lines: DataFrame,
    topic: Topic,
    warehouse: WarehousePaths,
    policy: HealthPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the files, consume the topic, refresh gold and return the written gold table."""
    publish_files(files, lines, topic)
    return ingest_and_refresh(files.sparkSession, topic, warehouse, policy)
