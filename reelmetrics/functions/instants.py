"""Timestamp arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, regardless of DST or other local clock changes."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def time_bucket(timestamp: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size bucket containing a timestamp, counted from the epoch."""
    return floor(unix_seconds(timestamp) / bucket_size.total_seconds())


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))
