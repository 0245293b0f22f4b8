"""Calendar expressions: month arithmetic, Sunday weeks and the February fiscal year.

Spark's ``months_between`` counts fractional months and ``date_trunc('week')``
starts on Monday; the business counts calendar-month boundaries crossed and
starts weeks on Sunday, so those are spelled out here.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

FISCAL_YEAR_FIRST_MONTH = 2  # fiscal years start on 1 February


def month_start(col: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col), "month")


def month_index(col: Column | str) -> Column:
    """year * 12 + month: differences count calendar months crossed."""
    c = F.to_date(col)
    return F.year(c) * 12 + F.month(c)


def months_apart(later: Column | str, earlier: Column | str) -> Column:
    return month_index(later) - month_index(earlier)


def week_start_sunday(col: Column | str) -> Column:
    """The Sunday on or before the date."""
    c = F.to_date(col)
    return F.date_sub(c, F.dayofweek(c) - 1)


def fiscal_year(col: Column | str) -> Column:
    c = F.to_date(col)
    return F.year(c) + F.when(F.month(c) >= FISCAL_YEAR_FIRST_MONTH, 1).otherwise(0)


def fiscal_quarter_number(col: Column | str) -> Column:
    c = F.to_date(col)
    shifted = (F.month(c) - FISCAL_YEAR_FIRST_MONTH + 12) % 12
    return (F.floor(shifted / 3) + 1).cast("int")


def fiscal_quarter_label(col: Column | str) -> Column:
    """'FY24-Q1' style label; FY24 runs from February 2023 to January 2024."""
    return F.format_string(
        "FY%02d-Q%d", fiscal_year(col) % 100, fiscal_quarter_number(col)
    )


def fiscal_quarter_start(col: Column | str) -> Column:
    """First day of the fiscal quarter containing the date."""
    c = F.to_date(col)
    shifted = (F.month(c) - FISCAL_YEAR_FIRST_MONTH + 12) % 12
    return F.add_months(F.trunc(c, "month"), -(shifted % 3).cast("int"))


def to_date_literal(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def month_floor(value: str | dt.date) -> dt.date:
    d = to_date_literal(value)
    return d.replace(day=1)


def add_months_py(d: dt.date, months: int) -> dt.date:
    idx = d.year * 12 + (d.month - 1) + months
    return dt.date(idx // 12, idx % 12 + 1, 1)


def collected_time(value: dt.datetime | None) -> dt.datetime | None:
    """A time that Spark handed to Python, in UTC and without a zone.

    Collected times are in the zone of the machine that runs the driver, so they must pass through here
    before they are stored, compared or handed back with :func:`instant`.
    """
    return value and value.astimezone(dt.timezone.utc).replace(tzinfo=None)


def instant(value: dt.datetime) -> Column:
    """A timestamp literal; a value without a zone is UTC, whatever zone the calling machine uses."""
    return F.lit(value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc))
