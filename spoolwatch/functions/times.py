"""Arithmetic on UTC timestamps stored as ``TIMESTAMP_NTZ``, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def micros_between(start: str, end: str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return expr(f"({end} - {start}) div {_MICROSECOND}")


def epoch_micros(timestamp: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(_EPOCH, timestamp)


def from_epoch_micros(micros: str) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp; the inverse of :func:`epoch_micros`."""
    return expr(f"{_EPOCH} + {_MICROSECOND} * ({micros})")


def processing_timestamp(fixed_time: datetime | None = None) -> Column:
    """Return the start time of the current query or micro-batch, or ``fixed_time`` for reproducible output."""
    if fixed_time is None:
        return from_epoch_micros("unix_micros(current_timestamp())")
    if fixed_time.tzinfo is not None:
        fixed_time = fixed_time.astimezone(timezone.utc).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{fixed_time.isoformat()}'")
