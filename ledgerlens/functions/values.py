"""Column expressions that turn stored ledger text into values.

All of them are native Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import EMPTY_CATEGORY

# White space stripped from both ends of amount and date text before reading it.
_SPACES = " \t\n\r\x0b\x0c"
# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INFINITY = float("inf")


def amount_value(text: Column) -> Column:
    """Read an amount text as a double, or null.

    The text is trimmed of white space and must be a plain decimal number with an
    optional sign, fraction and exponent. Anything else (a decimal comma, an inner
    space, NaN, infinity, empty text) gives null, and so does a value too large for
    a double. The line itself is kept; only its value is null.
    """
    trimmed = F.btrim(text, F.lit(_SPACES))
    parsed = F.when(trimmed.rlike(_DECIMAL), trimmed.try_cast("double"))
    return F.when(F.abs(parsed) < F.lit(_INFINITY), parsed)


def finite(number: Column) -> Column:
    """A double column with NaN and infinities turned into null."""
    value = number.cast("double")
    return F.when(F.abs(value) < F.lit(_INFINITY), value)


def amount_of(df: DataFrame, column: str = "amount") -> Column:
    """The amount value of a payments frame, whether it stores text or numbers."""
    if isinstance(df.schema[column].dataType, T.StringType):
        return amount_value(F.col(column))
    return finite(F.col(column))


def payment_year(date: Column) -> Column:
    """Calendar year of a date as an int."""
    return F.year(date).cast("int")


def in_year(date: Column, year: int) -> Column:
    """Date falls in a calendar year, written as a range so Parquet can skip row groups."""
    year = int(year)
    return (date >= F.lit(dt.date(year, 1, 1))) & (date < F.lit(dt.date(year + 1, 1, 1)))


def in_range(date: Column, start, end) -> Column:
    """Date lies in the inclusive range [start, end]; null dates fail."""
    return (date >= F.lit(start)) & (date <= F.lit(end))


def text_date(text: Column) -> Column:
    """Read 'yyyy-MM-dd' or 'dd.MM.yyyy' text as a date, else null."""
    trimmed = F.btrim(text, F.lit(_SPACES))
    iso = F.when(trimmed.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(trimmed, "yyyy-MM-dd"))
    dotted = F.when(trimmed.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"), F.try_to_date(trimmed, "dd.MM.yyyy"))
    return F.coalesce(iso, dotted)


def category_label(category: Column) -> Column:
    """A null category is shown as '(empty)'; an empty string stays empty."""
    return F.coalesce(category, F.lit(EMPTY_CATEGORY))


def positive_part(value: Column) -> Column:
    """The value when above zero, else zero."""
    return F.when(value > 0, value).otherwise(F.lit(0.0))


def negative_part(value: Column) -> Column:
    """The value when below zero, else zero."""
    return F.when(value < 0, value).otherwise(F.lit(0.0))


def equals_or_true(column: Column, value) -> Column:
    """Exact match on stored text; no value means no condition. Null text never matches."""
    if value is None:
        return F.lit(True)
    return F.coalesce(column == F.lit(value), F.lit(False))
