"""Typing of landed text: dates, money and quantities.

Every parser is total: unreadable text becomes NULL (or the documented
default) instead of failing the job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import col_of, na_to_null, strip

# Whole-text shapes accepted as dates: year-month-day with hyphens, or
# day.month.year / day/month/year; one or two digit day and month, a four
# digit year other than 0000.
DATE_SHAPE = r"^((?!0000)\d{4}-\d\d?-\d\d?|\d\d?[./]\d\d?[./](?!0000)\d{4})$"
DATE_FORMATS = ("yyyy-M-d", "d.M.yyyy", "d/M/yyyy")

# A plain decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent.
NUMBER_SHAPE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

MONEY_TYPE = "decimal(10,2)"


def date_from_text(text: Column) -> Column:
    """Date of already stripped text (see `parse_date`)."""
    parsed = F.coalesce(*[F.try_to_date(text, fmt) for fmt in DATE_FORMATS])
    return F.when(text.rlike(DATE_SHAPE), parsed)


def parse_date(c: str | Column) -> Column:
    """Date from `yyyy-m-d`, `d.m.yyyy` or `d/m/yyyy` text; NULL for anything else or an impossible day."""
    return date_from_text(strip(na_to_null(c)))


def with_parsed_date(df: DataFrame, source: str, out: str) -> DataFrame:
    """Adds column `out`, the date parsed from column `source`, stripping the text once."""
    t = f"_{out}_text"
    return df.withColumn(t, strip(na_to_null(source))).withColumn(out, date_from_text(F.col(t))).drop(t)


def money_text(c: str | Column) -> Column:
    """Money text with white space, every `$` and every `,` removed."""
    return strip(F.translate(strip(na_to_null(c)), "$,", ""))


def is_number_text(text: Column) -> Column:
    return F.coalesce(text.rlike(NUMBER_SHAPE), F.lit(False))


def money_from_text(text: Column, target: str = MONEY_TYPE) -> Column:
    return F.when(is_number_text(text), text.try_cast(target))


def parse_money(c: str | Column, target: str = MONEY_TYPE) -> Column:
    """Two-decimal amount, rounded half away from zero; NULL when unreadable or too large for the type.

    A decimal comma is not recognised: `12,50` reads as 1250.00.
    """
    return money_from_text(money_text(c), target)


def with_money(df: DataFrame, source: str, out: str, target: str = MONEY_TYPE) -> DataFrame:
    """Adds column `out`, the amount read from column `source`, cleaning the text once."""
    t = f"_{out}_text"
    return df.withColumn(t, money_text(source)).withColumn(out, money_from_text(F.col(t), target)).drop(t)


def money_overflows(c: str | Column, target: str = MONEY_TYPE) -> Column:
    """True for a readable amount whose rounded magnitude does not fit the money type."""
    text = money_text(c)
    return is_number_text(text) & text.try_cast(target).isNull()


def quantity_text(c: str | Column) -> Column:
    return strip(na_to_null(c))


def is_readable_quantity(c: str | Column) -> Column:
    return is_number_text(quantity_text(c))


def quantity_from_text(text: Column, default: int = 1) -> Column:
    whole = text.try_cast("double").try_cast("int")
    return F.when(is_number_text(text), whole).otherwise(F.lit(default))


def parse_quantity(c: str | Column, default: int = 1) -> Column:
    """Whole quantity truncated toward zero; missing or unreadable text gives `default`.

    A readable number outside the 32-bit range gives NULL, which the
    value-bound check reports.
    """
    return quantity_from_text(quantity_text(c), default)


def with_quantity(df: DataFrame, source: str, out: str, default: int = 1) -> DataFrame:
    """Adds column `out`, the quantity read from column `source`, cleaning the text once."""
    t = f"_{out}_text"
    return df.withColumn(t, quantity_text(source)).withColumn(out, quantity_from_text(F.col(t), default)).drop(t)


def quantity_overflows(c: str | Column) -> Column:
    text = quantity_text(col_of(c))
    return is_number_text(text) & text.try_cast("double").try_cast("int").isNull()
