"""Silver retention: archive expired partitions to bound table size, while gold still covers each engine's lifetime."""

import hashlib
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spoolwatch.operators.health import finalize_health, health_totals, merge_totals
from spoolwatch.policy import DEFAULT_POLICY, HealthPolicy
from spoolwatch.schemas import SILVER_SCHEMA
from spoolwatch.sources.storage import StoragePath
from spoolwatch.sources.tables import (
    DAY_PARTITION_COLUMN,
    SINK_METADATA_DIR,
    empty_table,
    move_files,
    read_table,
    require_disjoint_paths,
    write_with_success_marker,
)


@dataclass(frozen=True)
class Archive:
    """A date-partitioned table of archived silver readings, with mergeable per-engine totals in a hidden directory.

    Files are moved by rename, so each reading is in exactly one of the two tables even after an interrupted run.
    A totals version is committed once its file manifest is written. Reading the totals first merges in any files
    missing from the manifest, so each archived reading is scanned once per rule set. Not safe for concurrent jobs.
    """

    spark: SparkSession
    path: str

    def take_expired(
        self,
        silver_path: str,
        keep_days: int = 7,
        policy: HealthPolicy = DEFAULT_POLICY,
    ) -> list[date]:
        """Archive partitions at least ``keep_days`` days older than silver's latest one and return their dates.

        Silver must be a plain date-partitioned table, as written by compaction. Streams may continue to append.
        """
        if keep_days < 1:
            raise ValueError("keep_days must be at least 1")
        require_disjoint_paths(self.spark, silver_path, self.path)
        silver_dir = StoragePath(self.spark, silver_path)
        archive_dir = StoragePath(self.spark, self.path)
        partitions = silver_dir.visible_names()
        if (silver_dir / SINK_METADATA_DIR).exists() or not all(
            name.startswith(f"{DAY_PARTITION_COLUMN}=") for name in partitions
        ):
            raise ValueError(
                f"{silver_path} must be compacted into day folders before days can be archived"
            )
        days = [
            date.fromisoformat(name.removeprefix(f"{DAY_PARTITION_COLUMN}="))
            for name in partitions
            if (silver_dir / name).visible_names()
        ]
        expired_days = [day for day in days if (days[-1] - day).days >= keep_days]
        for day in expired_days:
            move_files(
                silver_dir / f"{DAY_PARTITION_COLUMN}={day}",
                archive_dir / f"{DAY_PARTITION_COLUMN}={day}",
            )
        self._totals(policy)
        return expired_days

    def lifetime_health(
        self, silver: DataFrame, policy: HealthPolicy = DEFAULT_POLICY
    ) -> DataFrame:
        """Compute engine health over the full history in silver and the archive."""
        return finalize_health(
            merge_totals(health_totals(silver, policy).union(self._totals(policy))),
            policy,
        )

    def _totals(self, policy: HealthPolicy) -> DataFrame:
        archive_dir = StoragePath(self.spark, self.path)
        totals_dir = (
            archive_dir
            / f"_totals/{hashlib.sha256(repr(policy.rules).encode()).hexdigest()[:16]}"
        )
        version = sum(name.endswith(".json") for name in totals_dir.visible_names())
        totals, processed_files = (
            health_totals(empty_table(self.spark, SILVER_SCHEMA), policy),
            set(),
        )
        if version:
            totals = read_table(
                self.spark, (totals_dir / str(version)).path, totals.schema
            )
            processed_files = set((totals_dir / f"{version}.json").read_json())
        files = {
            f"{partition}/{name}"
            for partition in archive_dir.visible_names()
            for name in (archive_dir / partition).visible_names()
        }
        if files <= processed_files:
            return totals
        readings = self.spark.read.schema(SILVER_SCHEMA).parquet(
            *(f"{self.path}/{name}" for name in sorted(files - processed_files))
        )
        next_version_path = (totals_dir / str(version + 1)).path
        write_with_success_marker(
            merge_totals(health_totals(readings, policy).union(totals)),
            next_version_path,
        )
        (totals_dir / f"{version + 1}.json").write_json(sorted(files | processed_files))
        return read_table(self.spark, next_version_path, totals.schema)
