"""Upserts on plain Parquet, for results that change a few rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit
from pyspark.sql.types import StructType

from spoolwatch.scaling.ranking import first_per_group
from spoolwatch.sources.storage import StoragePath
from spoolwatch.sources.tables import (
    to_struct_type,
    empty_table,
    read_table,
    write_with_success_marker,
)

# Every 8th version also compacts the previous 7, every 64th the previous 63, and so on.
COMPACTION_FACTOR = 8
_COMPACTION_SPANS = [COMPACTION_FACTOR**level for level in range(9, -1, -1)]
_METADATA_FILE = "_table.json"


def _get_version_span(version: int) -> int:
    """Return the number of versions covered by this version's directory."""
    return next(span for span in _COMPACTION_SPANS if version % span == 0)


def _get_covering_versions(version: int, after: int = 0) -> list[int]:
    """Return the versions whose directories contain all changes in ``(after, version]``, oldest first."""
    return (
        [*_get_covering_versions(version - _get_version_span(version), after), version]
        if version > after
        else []
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one directory of changes per version, numbered from 1; the latest row per key wins.

    Upsert cost is proportional to the changes, and a read opens a logarithmic number of directories. Committed
    directories are immutable, so concurrent readers are unaffected and replaying a version is a no-op. Only a
    single writer is supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
    ) -> KeyedTable:
        """Create an empty table, or open it if it already exists."""
        table = cls(spark, path, to_struct_type(schema), keys)
        metadata_path = StoragePath(spark, path) / _METADATA_FILE
        if not metadata_path.exists():
            metadata_path.write_json({"schema": table.schema.jsonValue(), "keys": keys})
        return table

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open an existing table."""
        metadata = (StoragePath(spark, path) / _METADATA_FILE).read_json()
        return cls(
            spark, path, StructType.fromJson(metadata["schema"]), metadata["keys"]
        )

    def has_version(self, version: int) -> bool:
        """Return whether the given version has been committed."""
        return StoragePath(self.spark, self._folder(version)).is_written()

    def latest_version(self) -> int:
        """Return the latest committed version (0 for a new table) without listing the table directory."""
        version = 0
        for span in _COMPACTION_SPANS:
            while self.has_version(version + span):
                version += span
        return version

    def folders_in_use(self) -> list[str]:
        """Return the directories of the latest snapshot. Older ones may be expired once their readers finish."""
        return [
            self._folder(version)
            for version in _get_covering_versions(self.latest_version())
        ]

    def read(
        self,
        version: int | None = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table as of a version (default: latest). ``only`` filters keys before versions are merged."""
        layers = self._layers(self.latest_version() if version is None else version)
        return self._overlay([only(layer) for layer in layers] if only else layers)

    def upsert(self, changes: DataFrame, version: int) -> bool:
        """Upsert rows, one per key, as the given version. Return ``False`` if that version already exists."""
        if self.has_version(version):
            return False
        layers_to_compact = self._layers(
            version - 1, after=version - _get_version_span(version)
        )
        merged_df = self._overlay(
            [*layers_to_compact, changes.select(self.schema.names)]
        )
        write_with_success_marker(
            merged_df.sortWithinPartitions(*self.keys), self._folder(version)
        )
        return True

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:010d}"

    def _layers(self, version: int, after: int = 0) -> list[DataFrame]:
        return [
            read_table(self.spark, self._folder(v), self.schema)
            for v in _get_covering_versions(version, after)
        ]

    def _overlay(self, layers: list[DataFrame]) -> DataFrame:
        """Return the latest row per key. The oldest layer is the largest, so it is anti-joined instead of ranked."""
        if not layers:
            return empty_table(self.spark, self.schema)
        base, *deltas = layers
        if not deltas:
            return base
        changes = deltas[0]
        if len(deltas) > 1:
            indexed_deltas = [
                layer.withColumn("_layer", lit(i)) for i, layer in enumerate(deltas)
            ]
            union_df = reduce(DataFrame.unionByName, indexed_deltas)
            changes = first_per_group(union_df, self.keys, [desc("_layer")]).drop(
                "_layer"
            )
        join_condition = expr(
            " AND ".join(f"base.{key} <=> changes.{key}" for key in self.keys)
        )
        return (
            base.alias("base")
            .join(changes.alias("changes"), join_condition, "left_anti")
            .unionByName(changes)
        )
