"""Time bucketing on instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the `seconds`-long interval holding `ts`, intervals aligned on 1970-01-01 UTC."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(seconds * MICROS_PER_SECOND)))


def batch_start(ts: Column, seconds: int = 2) -> Column:
    return floor_time(ts, seconds)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from `earlier` to `later`, at microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))
