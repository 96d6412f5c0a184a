"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_week(d: Column) -> Column:
    return F.weekofyear(d)


def day_of_week_sunday0(d: Column) -> Column:
    """Sunday = 0 ... Saturday = 6."""
    return F.dayofweek(d) - 1


def day_of_week_monday1(d: Column) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return F.weekday(d) + 1


def month_name(d: Column) -> Column:
    return F.date_format(d, "MMMM")


def is_weekday(d: Column) -> Column:
    return F.weekday(d) < 5


def utc_date(at: Column) -> Column:
    """The date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))
