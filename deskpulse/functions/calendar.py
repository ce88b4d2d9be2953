"""Calendar attributes of the date dimension as Spark column expressions.

Weeks start on Sunday and the week holding 1 January is week 1, so the week
number is computed from the day of the year and the weekday of 1 January,
not with ``weekofyear`` (which is ISO and starts weeks on Monday).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """``yyyyMMdd`` as an integer key."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def sunday_week_number(d: Column) -> Column:
    """Week of the year with Sunday-start weeks; 1 January is always in week 1."""
    jan1_weekday = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + jan1_weekday - 2) / 7) + 1).cast("int")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def day_name(d: Column) -> Column:
    """Full English weekday name (``dayname`` would abbreviate)."""
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    """Full English month name (``monthname`` would abbreviate)."""
    return F.date_format(d, "MMMM")


def quarter_label(d: Column) -> Column:
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string"))


PERIODS = ("day", "week", "month")


def period_start(d: Column, period: str) -> Column:
    """First day of the day, Sunday-start week or month holding ``d``."""
    if period == "day":
        return d
    if period == "week":
        return F.date_sub(d, F.dayofweek(d) - 1)
    if period == "month":
        return F.trunc(d, "month")
    raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
