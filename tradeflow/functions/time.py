"""Time-unit conversions of the feed encoding and parameter parsing."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_day_to_date(col: Column) -> Column:
    """Epoch days (the wire form of DATE) to a DATE."""
    return F.date_from_unix_date(col)


def epoch_micros_to_timestamp(col: Column, unit: str = "micros") -> Column:
    """Epoch time to a TIMESTAMP.  The capture writes TIMESTAMP columns as
    microseconds; ``unit="millis"`` reads values produced by millisecond
    encoders."""
    if unit == "micros":
        return F.timestamp_micros(col)
    if unit == "millis":
        return F.timestamp_millis(col)
    raise ValueError(f"unknown timestamp unit {unit!r}")


def iso_to_epoch_ms(value: str) -> int:
    """Milliseconds since the epoch of an ISO-8601 instant such as
    ``2025-07-01T00:00:00Z`` (no zone means UTC)."""
    dt = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return int(dt.timestamp() * 1000)
