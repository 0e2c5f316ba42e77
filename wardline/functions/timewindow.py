"""UTC calendar days and closed time windows, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
UTC = dt.timezone.utc


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, by arithmetic on epoch microseconds."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_start(day: Column) -> Column:
    """00:00:00.000000 UTC of a date."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * F.lit(MICROS_PER_DAY))


def day_end(day: Column) -> Column:
    """23:59:59.999999 UTC of a date: the inclusive end of its window."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * F.lit(MICROS_PER_DAY)
                              + F.lit(MICROS_PER_DAY - 1))


def instant(value) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime, date or ISO text ('Z' allowed)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def ts_lit(value) -> Column:
    return F.lit(instant(value))


def within(ts: Column, start=None, end=None) -> Column:
    """start <= ts <= end, either bound optional."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= ts_lit(start))
    if end is not None:
        cond = cond & (ts <= ts_lit(end))
    return cond
