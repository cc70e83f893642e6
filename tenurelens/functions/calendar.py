"""The shifted work calendar of a work-log entry.

Stored start dates are one day behind the day the work happened, so the
working date is the stored date plus `day_shift` days.  The week key pairs
the calendar year of the working date with its ISO week number, so
late-December days that fall in ISO week 1 share a key with the first week
of the same calendar year.  `iso_year=True` pairs the week with its ISO year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_date(startdate: Column) -> Column:
    """Calendar date of the stored start time (zoneless)."""
    return F.to_date(startdate)


def work_date(log_day: Column, day_shift: int = 1) -> Column:
    return F.date_add(log_day, day_shift) if day_shift else log_day


def week_year(day: Column, iso_year: bool = False) -> Column:
    if iso_year:
        return F.extract(F.lit("YEAROFWEEK"), day).cast("int")
    return F.year(day)


def week_number(day: Column) -> Column:
    return F.weekofyear(day)


def is_weekend(day: Column) -> Column:
    """Saturday or Sunday (weekday() is 0 for Monday)."""
    return F.weekday(day) >= 5
