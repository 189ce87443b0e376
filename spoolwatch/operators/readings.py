"""Transform messages or records into labelled readings, in both batch and streaming queries."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, when

from spoolwatch.functions.numbers import is_finite, regime
from spoolwatch.functions.times import processing_timestamp
from spoolwatch.operators.messages import decode
from spoolwatch.policy import DEFAULT_POLICY, HealthPolicy
from spoolwatch.schemas import MONITORED_SENSORS, MONITORED_SOURCES, SILVER_COLUMNS

HAS_ENGINE = "engine_id IS NOT NULL"
HAS_KEY = "engine_id IS NOT NULL AND cycle IS NOT NULL"


def rename_monitored_sensors(
    df: DataFrame, source_columns: Mapping[str, str] = MONITORED_SOURCES
) -> DataFrame:
    """Rename the four monitored sensors from numbered source columns to descriptive names."""
    return df.withColumnsRenamed(
        {source: name for name, source in source_columns.items()}
    )


def decode_readings(
    messages: DataFrame, source_columns: Mapping[str, str] = MONITORED_SOURCES
) -> DataFrame:
    """Decode one reading per message, preserving the input columns. Only monitored sensors are converted."""
    return rename_monitored_sensors(
        decode(messages, list(source_columns.values())), source_columns
    )


def to_silver(
    readings: DataFrame,
    policy: HealthPolicy = DEFAULT_POLICY,
    *,
    keep: Sequence[str] = (),
    now: datetime | None = None,
) -> DataFrame:
    """Add the anomaly label and processing timestamp, then select the silver columns and those in ``keep``."""
    enriched = readings.withColumns(
        {"anomaly_status": policy.label(), "processed_at": processing_timestamp(now)}
    )
    return enriched.selectExpr(*SILVER_COLUMNS, *keep)


def with_valid_regime(df: DataFrame) -> DataFrame:
    """Add the operating ``regime`` to readings or records and drop rows where it is null."""
    return df.withColumn("regime", regime()).filter("regime IS NOT NULL")


def rejection_reason() -> Column:
    """Return the reason a decoded message fails validation for silver, or null if it is valid."""
    return (
        when(expr("coalesce(octet_length(value), 0) = 0"), "EMPTY")
        .when(expr("NOT readable"), "UNREADABLE")
        .when(isnull("engine_id"), "NO_ENGINE_ID")
        .when(isnull("cycle"), "NO_CYCLE")
        .when(~is_finite(*MONITORED_SENSORS), "BAD_SENSOR")
    )
