"""Calendar parts of a purchase day.  Days come from zone-free timestamps, so they never
shift with the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_START = date(2016, 1, 1)
CALENDAR_END = date(2018, 12, 31)


def purchase_day(ts="purchase_timestamp") -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return c.cast("date")


def time_key(day: Column) -> Column:
    """``yyyymmdd`` as an int."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def month_name(day: Column) -> Column:
    """English month name padded with blanks to nine characters."""
    return F.rpad(F.date_format(day, "MMMM"), 9, " ")


def month_name_of(month: Column) -> Column:
    """Padded English name of a month number."""
    return month_name(F.make_date(F.lit(2000), month, F.lit(1)))


def is_weekend(day: Column) -> Column:
    """Saturday or Sunday (Spark numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(day).isin(1, 7)


def in_calendar(day: Column, start: date = CALENDAR_START, end: date = CALENDAR_END) -> Column:
    return day.between(F.lit(start), F.lit(end))
