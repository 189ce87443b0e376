"""A directory containing the six input tables, each stored as ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spoolwatch import schemas
from spoolwatch.sources.topics import FolderTopic


@dataclass(frozen=True)
class Dataset:
    """Reads the input tables with explicit schemas to avoid schema inference jobs."""

    spark: SparkSession
    folder: str

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))

    @property
    def files(self) -> DataFrame:
        """The manifest of source text files."""
        return self._read("source_files", schemas.SOURCE_FILES_SCHEMA)

    @property
    def lines(self) -> DataFrame:
        """The raw lines of the source files."""
        return self._read("raw_lines", schemas.RAW_LINES_SCHEMA)

    @property
    def life_labels(self) -> DataFrame:
        """Remaining useful life labels: the number of cycles each test unit ran after its last record."""
        return self._read("life_labels", schemas.LIFE_LABELS_SCHEMA)

    @property
    def rules(self) -> DataFrame:
        """Candidate sets of threshold rules."""
        return self._read("threshold_rules", schemas.THRESHOLD_RULES_SCHEMA)

    @property
    def topic(self) -> FolderTopic:
        """The telemetry topic."""
        return FolderTopic(self.spark, self._path("topic_messages"))

    @property
    def silver_path(self) -> str:
        """The path of the silver readings table."""
        return self._path("silver_readings")

    @property
    def silver(self) -> DataFrame:
        """The silver readings table."""
        return self._read("silver_readings", schemas.SILVER_SCHEMA)
