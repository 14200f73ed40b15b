"""Calendar dates in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(timestamp: Column) -> Column:
    """The first day of the month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_week(timestamp: Column) -> Column:
    """The Monday of the week."""
    return F.trunc(utc_date(timestamp), "week")
