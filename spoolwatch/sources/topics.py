"""Telemetry topic backed by Kafka or by a directory of Parquet files.

Both backends return messages with the columns ``partition_id``, ``log_offset``, ``sent_at`` and ``value``.
"""

import hashlib
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from spoolwatch import schemas
from spoolwatch.functions.times import processing_timestamp, from_epoch_micros
from spoolwatch.sources.storage import StoragePath
from spoolwatch.sources.tables import UNLIMITED_FILE_AGE_OPTIONS

KAFKA_SCHEME = "kafka://"
LATEST, EARLIEST = "latest", "earliest"

# Splits a large Kafka partition, which would otherwise be read by a single task.
_MESSAGES_PER_TASK = 250_000


class Topic(Protocol):
    """Interface for publishing to and reading from a topic."""

    def publish(self, messages: DataFrame) -> None:
        """Publish each row's ``value`` as an unkeyed message."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset."""

    def stream_from(self, starting: str, checkpoint: str) -> DataFrame:
        """Stream messages from ``starting``. A restart keeps the position chosen on the checkpoint's first run."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the session's classpath."""

    spark: SparkSession
    servers: str
    name: str
    messages_per_batch: int | None = None

    def source_options(self, starting: str) -> dict[str, str]:
        """Return the Kafka source options for a consumer that starts at ``earliest`` or ``latest``."""
        options = {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}
        if self.messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_batch)
        return {
            **options,
            "startingOffsets": starting,
            "maxRecordsPerPartition": str(_MESSAGES_PER_TASK),
        }

    def publish(self, messages: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        messages.selectExpr("binary(value) AS value").write.save(
            format="kafka", mode="append", **options
        )

    def read(self) -> DataFrame:
        return from_kafka_rows(
            self.spark.read.load(format="kafka", **self.source_options(EARLIEST))
        )

    def stream(self) -> DataFrame:
        return self.stream_from(EARLIEST, checkpoint="")

    def stream_from(self, starting: str, checkpoint: str) -> DataFrame:
        # The connector itself records its starting offsets in the query's checkpoint.
        return from_kafka_rows(
            self.spark.readStream.load(format="kafka", **self.source_options(starting))
        )


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the topic schema."""
    return df.select(
        expr("bigint(`partition`) AS partition_id"),
        expr("`offset` AS log_offset"),
        from_epoch_micros("unix_micros(`timestamp`)").alias("sent_at"),
        "value",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic that stores any extra published columns. Concurrent publishers are not supported."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def publish(self, messages: DataFrame) -> None:
        # Each task writes one partition and assigns offsets after the current maximum, which avoids a shuffle.
        first_offset = self._next_offset()
        observation = Observation()
        row_index_sql = "monotonically_increasing_id() % shiftleft(1L, 33)"
        with_offsets = messages.select(
            expr("bigint(spark_partition_id()) AS partition_id"),
            expr(f"{first_offset} + {row_index_sql} AS log_offset"),
            processing_timestamp().alias("sent_at"),
            expr("binary(value) AS value"),
            *messages.drop(*schemas.MESSAGE_KEY, "sent_at", "value").columns,
        )
        next_offset = expr(
            f"coalesce(max(log_offset) + 1, {first_offset}) AS following"
        )
        with_offsets.observe(observation, next_offset).write.parquet(
            self.path, mode="append"
        )
        if not (offset_file := self._high_water_mark()).exists():
            offset_file.write_json(observation.get["following"])

    def read(self) -> DataFrame:
        return self.spark.read.schema(schemas.TOPIC_SCHEMA).parquet(self.path)

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(schemas.TOPIC_SCHEMA).options(
            **UNLIMITED_FILE_AGE_OPTIONS
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if StoragePath(self.spark, self.path).is_file():
            # The file source rejects a single file path, but accepts a glob that matches only that file.
            return reader.parquet(f"{self.path[:-1]}[{self.path[-1]}]")
        return reader.parquet(self.path)

    def stream_from(self, starting: str, checkpoint: str) -> DataFrame:
        checkpoint_dir = StoragePath(self.spark, checkpoint)
        skipped_files_path = checkpoint_dir / "skipped_files.json"
        is_restart = (checkpoint_dir / "metadata").exists()
        if not (skipped_files_path.exists() if is_restart else starting == LATEST):
            return self.stream()
        # A consumer may start before anything has been published.
        StoragePath(self.spark, self.path).make_folder()
        if not skipped_files_path.exists():
            skipped_files_path.write_json(self._file_names())
        # Published files are immutable, and filtering on file name lets Spark prune them without opening them.
        skipped_names = ", ".join(map(repr, ["", *skipped_files_path.read_json()]))
        return self.stream().filter(f"_metadata.file_name NOT IN ({skipped_names})")

    def _file_names(self) -> list[str]:
        return sorted(uri.rpartition("/")[2] for uri in self.read().inputFiles())

    def _high_water_mark(self) -> StoragePath:
        """Return the path of the cached next offset, keyed by a hash of the file names to avoid stale reads."""
        digest = hashlib.sha256("/".join(self._file_names()).encode()).hexdigest()
        return StoragePath(self.spark, self.path) / f"_offsets/{digest}.json"

    def _next_offset(self) -> int:
        """Return the next offset, scanning only if files were added or removed since the last publish."""
        if not StoragePath(self.spark, self.path).exists():
            return 0
        if (offset_file := self._high_water_mark()).exists():
            return offset_file.read_json()
        return self.read().selectExpr("coalesce(max(log_offset) + 1, 0)").first()[0]


def open_topic(
    spark: SparkSession, location: str, batch_limit: int | None = None
) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port]/name`` or at a directory path.

    ``batch_limit`` caps the micro-batch size: in messages for Kafka, in files for a directory.
    """
    if not location.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, location, batch_limit)
    servers, _, name = location.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, not {location!r}")
    return KafkaTopic(spark, servers, name, batch_limit)
