"""Update gold incrementally by merging complete days of readings, without reprocessing earlier days."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from spoolwatch.operators.daily import with_processed_date
from spoolwatch.operators.health import (
    finalize_health,
    gold_schema,
    health_totals,
    merge_totals,
)
from spoolwatch.policy import DEFAULT_POLICY, HealthPolicy
from spoolwatch.schemas import SILVER_SCHEMA
from spoolwatch.sources.storage import StoragePath, new_workspace_path
from spoolwatch.sources.tables import (
    to_struct_type,
    empty_table,
    write_with_success_marker,
)

_DAY_PARTITION_PREFIX = "processed_date="


@dataclass(frozen=True)
class IncrementalGold:
    """A gold table of mergeable per-engine totals, with one ``<number>_<day>`` version directory per merged day.

    A single write commits both the updated totals and the record that the day was merged, so an interrupted run
    cannot lose or double-count a day. Only the name and success marker of older versions are used. The last
    version of each run also includes the finalized gold columns, for consumers that do not use this library.
    """

    spark: SparkSession
    path: str
    policy: HealthPolicy = DEFAULT_POLICY

    def merged_days(self) -> list[date]:
        """Return the days included in the table, in merge order."""
        return [_parse_version_date(version) for version in self._versions()]

    def read(self) -> DataFrame:
        """Return the current health rows, including ``day_count``."""
        versions = self._versions()
        if versions:
            totals = self.spark.read.parquet(f"{self.path}/{versions[-1]}")
        else:
            totals = self._daily_totals(
                with_processed_date(empty_table(self.spark, SILVER_SCHEMA))
            )
        return finalize_health(totals, self.policy, keep=["day_count"])

    def merge(self, silver: DataFrame, before: date | None = None) -> list[date]:
        """Merge the days of silver that are not in the table yet, oldest first, and return them.

        Merged days are never reprocessed, so set ``before`` to the first day that may still receive data. If silver
        is partitioned by ``processed_date``, partition pruning skips the days already merged.
        """
        versions = self._versions()
        readings = (
            silver
            if "processed_date" in silver.columns
            else with_processed_date(silver)
        )
        processed_date = col("processed_date")
        pending = readings.filter(
            ~processed_date.isin([_parse_version_date(version) for version in versions])
        )
        if before is not None:
            pending = pending.filter(processed_date < before)

        # Aggregate all pending days in one scan; each merge then reads only its own staging partition.
        daily_totals = self._daily_totals(pending)
        staging = StoragePath(
            self.spark, new_workspace_path(self.spark, "daily-totals")
        )
        daily_totals.write.parquet(staging.path, partitionBy="processed_date")
        days = [
            date.fromisoformat(name.removeprefix(_DAY_PARTITION_PREFIX))
            for name in staging.visible_names()
        ]

        schema = daily_totals.drop("processed_date").schema
        for day in days:
            paths = [
                f"{staging.path}/{_DAY_PARTITION_PREFIX}{day}",
                *(f"{self.path}/{name}" for name in versions[-1:]),
            ]
            totals = merge_totals(self.spark.read.schema(schema).parquet(*paths))
            versions.append(f"{len(versions) + 1:06d}_{day}")
            snapshot = self._with_gold_columns(totals) if day == days[-1] else totals
            write_with_success_marker(snapshot, f"{self.path}/{versions[-1]}")
        return days

    def _with_gold_columns(self, totals: DataFrame) -> DataFrame:
        gold_cols = to_struct_type(gold_schema(self.policy)).names
        return finalize_health(
            totals,
            self.policy,
            keep=[name for name in totals.columns if name not in gold_cols],
        )

    def _daily_totals(self, readings: DataFrame) -> DataFrame:
        totals = health_totals(
            readings, self.policy, by=["engine_id", "processed_date"]
        )
        return totals.withColumn("day_count", expr("1L"))

    def _versions(self) -> list[str]:
        table_dir = StoragePath(self.spark, self.path)
        return [
            name
            for name in table_dir.visible_names()
            if (table_dir / name).is_written()
        ]


def _parse_version_date(version: str) -> date:
    return date.fromisoformat(version.partition("_")[2])
