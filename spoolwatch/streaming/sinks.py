"""Table and console sinks, with helpers for starting and awaiting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from spoolwatch.sources.keyed_table import KeyedTable
from spoolwatch.sources.storage import StoragePath
from spoolwatch.sources.tables import (
    SINK_METADATA_DIR,
    append_idempotent,
    apply_partition_layout,
    require_appendable,
)

# Default trigger interval for long-running queries.
BATCH_INTERVAL = "5 seconds"

_POLL_SECONDS = 0.5


@dataclass(frozen=True)
class StreamRun:
    """A query's checkpoint location and trigger interval. Without an interval, it uses the ``availableNow`` trigger."""

    checkpoint: str
    interval: str | None = BATCH_INTERVAL

    @classmethod
    def backlog(cls, checkpoint: str) -> StreamRun:
        """Return a config for a query that processes all available data and then stops."""
        return cls(checkpoint, interval=None)

    def branch(self, name: str) -> StreamRun:
        """Return a config with the same trigger and its own checkpoint subdirectory."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with this checkpoint and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def batch_name(self, spark: SparkSession, batch_id: int) -> str:
        """Return a batch identifier that is stable across restarts and unique across queries."""
        query_id = (StoragePath(spark, self.checkpoint) / "metadata").read_json()["id"]
        return f"{query_id}/{batch_id}"

    def require_progress(self, spark: SparkSession, table: str) -> None:
        """Raise if the checkpoint is new, since the existing table would treat its batches as already committed."""
        if not (StoragePath(spark, self.checkpoint) / "offsets").exists():
            raise ValueError(
                f"{table} was written with another checkpoint than {self.checkpoint}"
            )


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], config: StreamRun
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch's new or updated rows. A batch may be replayed after a failure."""
    return config.start(stream.writeStream.outputMode("update").foreachBatch(handler))


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Persist a batch for reuse within the context. Partitions lost with an executor are recomputed from the source."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()


def append_to_table(stream: DataFrame, path: str, config: StreamRun) -> StreamingQuery:
    """Append a stream to a Parquet table exactly once, partitioning readings by date.

    New tables use Spark's file sink. Its metadata log would hide existing files, so a table that has data
    files but no log is appended to with ``foreachBatch`` instead.
    """
    table_path = StoragePath(stream.sparkSession, path)
    if (table_path / SINK_METADATA_DIR).exists():
        config.require_progress(stream.sparkSession, path)
    elif table_path.holds("[^_.]*"):
        return append_batches_to_table(stream, path, config)
    stream, partition_columns = apply_partition_layout(stream, path)
    return config.start(
        stream.writeStream.format("parquet")
        .partitionBy(partition_columns)
        .option("path", path)
    )


def append_batches_to_table(
    stream: DataFrame, path: str, config: StreamRun
) -> StreamingQuery:
    """Append a stream exactly once to a plain Parquet table, which other writers may share."""
    require_appendable(stream, path)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if not append_idempotent(
            batch, path, config.batch_name(batch.sparkSession, batch_id)
        ):
            _write_noop(batch)

    return for_each_batch(stream, append_batch, config)


def init_keyed_output(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    keys: Sequence[str],
    config: StreamRun,
) -> KeyedTable:
    """Initialize a stream's keyed output table. Batch ``n`` writes table version ``n + 1``."""
    table = KeyedTable.create(spark, path, schema, keys)
    if table.latest_version():
        config.require_progress(spark, path)
    return table


def upsert_into_table(
    stream: DataFrame, path: str, keys: Sequence[str], config: StreamRun
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into a keyed table on each micro-batch."""
    table = init_keyed_output(stream.sparkSession, path, stream.schema, keys, config)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch, batch_id + 1):
            _write_noop(batch)

    return for_each_batch(stream, upsert_batch, config)


def show_on_console(
    stream: DataFrame, config: StreamRun, num_rows: int = 20
) -> StreamingQuery:
    """Print the first ``num_rows`` rows of each batch without truncation. The rest are not collected to the driver."""
    return for_each_batch(
        stream, lambda batch, _: batch.show(num_rows, truncate=False), config
    )


def await_streams(queries: Sequence[StreamingQuery], config: StreamRun) -> None:
    """Wait for all ``availableNow`` queries, or any long-running query, to terminate. Propagates query failures."""
    try:
        if config.interval is None:
            for query in queries:
                query.awaitTermination()
        while not any(query.awaitTermination(_POLL_SECONDS) for query in queries):
            continue
    finally:
        for query in queries:
            query.stop()


def _write_noop(batch: DataFrame) -> None:
    """Write a replayed batch to the no-op sink; a stateful query commits its state only if the batch is executed."""
    batch.write.save(format="noop", mode="append")
