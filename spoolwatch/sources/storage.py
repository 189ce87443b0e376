"""File operations on any Hadoop file system, and the shared directory for intermediate results."""

from __future__ import annotations

import json
import tempfile
import uuid
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class StoragePath:
    """A path on the Hadoop file system identified by its URI scheme."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._path)

    def is_written(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def starts_with(self, signature: bytes) -> bool:
        """Return whether this file starts with the given bytes."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readNBytes(len(signature))) == signature
        finally:
            stream.close()

    def uri(self) -> str:
        """Return the fully qualified URI, in the format of Spark's ``_metadata.file_path``."""
        return (
            StoragePath(self._spark, self._files.makeQualified(self._path).toString())
            ._path.toUri()
            .toString()
        )

    def overlaps(self, other: StoragePath) -> bool:
        """Return whether the two paths are equal or one contains the other."""
        shorter, longer = sorted(
            (f"{path.uri().rstrip('/')}/" for path in (self, other)), key=len
        )
        return longer.startswith(shorter)

    def holds(self, pattern: str) -> bool:
        """Return whether any direct child of this directory matches a glob pattern."""
        return bool(self._files.globStatus((self / pattern)._path))

    def visible_names(self) -> list[str]:
        """List the names of direct children visible to Spark; empty if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        """Create an empty directory unless the path already exists."""
        if not self.exists():
            self._files.mkdirs(self._path)

    def move_to(self, target: StoragePath) -> None:
        """Rename this file or directory; the target must not exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def copy_to(self, target: StoragePath) -> None:
        """Copy this file; the target must not exist."""
        file_util = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            self._files,
            self._path,
            target._files,
            target._path,
            False,
            False,
            self._files.getConf(),
        )

    def write_json(self, content: Any) -> None:
        """Atomically write a small JSON document to a new file."""
        self.write_bytes(json.dumps(content).encode())

    def write_bytes(self, content: bytes) -> None:
        """Atomically write a small byte string to a new file."""
        temp_path = StoragePath(self._spark, f"{self.path}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.move_to(self)

    def read_json(self) -> Any:
        """Load a small JSON document."""
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="spoolwatch-")
    if checkpoint_dir is None or urlparse(shared_dir).path not in checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory, so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_and_measure(df: DataFrame, *metrics: Column) -> tuple[Any, ...]:
    """Return the materialized DataFrame, followed by aggregate metrics observed in the same pass."""
    named_metrics = {f"measure_{i}": metric for i, metric in enumerate(metrics)}
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(metric.alias(name) for name, metric in named_metrics.items())
        )
    )
    metric_values = observation.get
    return materialized_df, *(metric_values[name] for name in named_metrics)
