"""UTC calendar parts of instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_start(d: Column) -> Column:
    """The instant at 00:00 UTC of a date."""
    return F.timestamp_micros(F.unix_date(d).cast("bigint") * F.lit(MICROS_PER_DAY))


def utc_month_start(ts: Column) -> Column:
    """First instant of the UTC calendar month of an instant."""
    return utc_day_start(F.trunc(utc_date(ts), "month"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, microseconds kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def utc_instant(text: str) -> Column:
    """A literal instant from RFC 3339 text such as ``2024-06-01T00:00:00Z``."""
    return F.lit(text).try_cast("timestamp")
