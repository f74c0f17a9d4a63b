"""Date and time expressions. Timestamps are timezone-naive, and no result depends on the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    datediff,
    dayofmonth,
    floor,
    last_day,
    least,
    lit,
    weekday,
    when,
    window,
    year,
)


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def year_month(day: Column | str) -> Column:
    """Return the month of a date or timestamp as a YYYYMM integer."""
    return year(day) * 100 + F.month(day)


def month_index(day: Column | str) -> Column:
    """Return the number of months since year 0. Unlike YYYYMM, consecutive months have consecutive numbers."""
    return year(day) * 12 + F.month(day) - 1


def index_to_year_month(index: Column) -> Column:
    """Convert a :func:`month_index` to YYYYMM."""
    return (floor(index / 12) * 100 + index % 12 + 1).cast("int")


def next_year_month(month: Column) -> Column:
    """Add one month to a YYYYMM value."""
    return when(month % 100 == 12, month + 100 - 11).otherwise(month + 1)


def days_to_month_end(day: Column | str) -> Column:
    return datediff(last_day(day), day)


def is_workday(day: Column | str) -> Column:
    return weekday(day) < 5


def workdays_between(start_date: Column, end_date: Column) -> Column:
    """Count the workdays (Monday to Friday) from ``start_date`` to ``end_date``, inclusive."""
    days_from_monday = weekday(start_date) + datediff(end_date, start_date) + 1
    workdays_from_monday = floor(days_from_monday / 7) * 5 + least(
        days_from_monday % 7, lit(5)
    )
    return workdays_from_monday - least(weekday(start_date), lit(5))


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour. Unlike ``date_trunc``, this involves no time zone conversion."""
    return window(timestamp, "1 hour")["start"]


def day_bit(day: Column | str) -> Column:
    """Return a bitmask with only the bit for the day of the month set."""
    return call_function("shiftleft", lit(1).cast("long"), dayofmonth(day))


def active_days_bitmask(day: Column | str, condition: Column | None = None) -> Column:
    """Aggregate the days of one month that have rows into a bitmask, one bit per day.

    Bitmasks from several groups merge with ``bit_or``, and ``bit_count`` returns the number of days, so days are
    counted map-side without the extra shuffle of a distinct count.
    """
    return coalesce(
        bit_or(day_bit(day) if condition is None else when(condition, day_bit(day))),
        lit(0),
    )
