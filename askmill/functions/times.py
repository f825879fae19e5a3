"""Derive calendar fields from epoch seconds. All fields are in UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from askmill.functions.columns import ColumnOrName, as_column

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000


def epoch_seconds(day: date) -> int:
    """Return the epoch seconds of midnight UTC on the given date."""
    return (day - date(1970, 1, 1)).days * DAY


def creation_timestamp(seconds: ColumnOrName = "creation_date") -> Column:
    """Convert epoch seconds to a timestamp, returning null outside the years 1 to 9999."""
    seconds = as_column(seconds)
    return F.timestamp_seconds(
        F.when(
            seconds.between(epoch_seconds(date.min), epoch_seconds(date.max)), seconds
        )
    )


def to_local_seconds(seconds: ColumnOrName, time_zone: Column) -> Column:
    """Shift epoch seconds by the time zone's offset at that instant, so that their UTC fields give local time."""
    return F.unix_seconds(F.from_utc_timestamp(creation_timestamp(seconds), time_zone))


def day_number(seconds: ColumnOrName) -> Column:
    """Return the number of whole days since 1970-01-01."""
    return F.floor(as_column(seconds) / DAY)


def utc_day(seconds: ColumnOrName) -> Column:
    return F.date_from_unix_date(day_number(seconds).cast("int"))


def utc_week(seconds: ColumnOrName) -> Column:
    """Return the first day of the week (Monday)."""
    return F.trunc(utc_day(seconds), "week")


def utc_month(seconds: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(utc_day(seconds), "month")


def utc_weekday(seconds: ColumnOrName) -> Column:
    """Return the ISO weekday, where Monday is 1 and Sunday is 7."""
    return (F.pmod(day_number(seconds) + 3, 7) + 1).cast("int")


def utc_hour(seconds: ColumnOrName) -> Column:
    return (F.pmod(as_column(seconds), DAY) / HOUR).cast("int")


def is_weekend(seconds: ColumnOrName) -> Column:
    return utc_weekday(seconds) >= 6


def in_working_hours(seconds: ColumnOrName) -> Column:
    """Check whether the time falls on Monday to Friday, from 09:00 (inclusive) to 18:00 (exclusive)."""
    return ~is_weekend(seconds) & utc_hour(seconds).between(9, 17)


def period_label(day: ColumnOrName, pattern: str) -> Column:
    """Format a date as a period label, using ``undated`` for null dates."""
    return F.coalesce(F.date_format(day, pattern), F.lit("undated"))
