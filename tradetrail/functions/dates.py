"""Date arithmetic that is independent of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_REFERENCE_MONDAY = dt.date(2001, 1, 1)


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing `day`."""
    return F.date_sub(day, F.weekday(day))


def is_weekday(day: Column) -> Column:
    return F.weekday(day) < 5


def weekdays_between(start_date: Column, end_date: Column) -> Column:
    """Count weekdays (Monday to Friday) from `start_date` (exclusive) to `end_date` (inclusive)."""

    def count_weekdays_through(day: Column) -> Column:
        weeks = F.floor(F.datediff(day, F.lit(_REFERENCE_MONDAY)) / 7)
        return weeks * 5 + F.least(F.weekday(day) + 1, F.lit(5))

    return (count_weekdays_through(end_date) - count_weekdays_through(start_date)).cast(
        "int"
    )


def in_trailing_window(
    day: Column, end_date: dt.date | None, window_days: int | Column
) -> Column:
    """Check whether `day` is after `end_date - window_days`. Never true if `end_date` is None."""
    return day > F.date_sub(F.lit(end_date).cast("date"), window_days)


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    return F.floor(F.pmod(F.unix_seconds(timestamp), 86400) / 3600).cast("int")
