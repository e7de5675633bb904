"""Expressions for epoch-aligned time periods, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, timestamp_micros, unix_micros

from tidemark.functions.numeric import floor_divide

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{to_micros(duration)} microseconds"


def period_no(ts: Column, length: timedelta) -> Column:
    """Return the index of the period containing ``ts``."""
    return floor_divide(unix_micros(ts), to_micros(length))


def period_start(index: Column, length: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_micros(index * to_micros(length))


def floor_time(ts: Column, length: timedelta) -> Column:
    """Truncate ``ts`` to the start of its period."""
    return period_start(period_no(ts, length), length)


def utc_date(ts: Column) -> Column:
    """Return the calendar date of ``ts`` in UTC."""
    return date_from_unix_date(period_no(ts, DAY).cast("int"))


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)
