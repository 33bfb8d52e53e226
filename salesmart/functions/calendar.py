"""Calendar expressions for the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of


def date_key(d: str | Column) -> Column:
    """Integer `yyyymmdd` key of a date; NULL stays NULL."""
    d = col_of(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(d: str | Column) -> dict[str, Column]:
    """Calendar year, quarter, month, ISO week, ISO weekday (Monday 1) and day of month, as smallint.

    The year is the calendar year even where the ISO week belongs to the
    next or previous year (2024-12-30 is year 2024, week 1).
    """
    d = col_of(d)
    return {
        "year": F.year(d).cast("smallint"),
        "quarter": F.quarter(d).cast("smallint"),
        "month": F.month(d).cast("smallint"),
        "week": F.weekofyear(d).cast("smallint"),
        "day_of_week": (F.weekday(d) + 1).cast("smallint"),
        "day_of_month": F.dayofmonth(d).cast("smallint"),
    }
