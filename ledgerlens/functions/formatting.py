"""Display formatting of amounts, ratios and scores, as native Spark expressions.

Numbers are rounded to nearest on the exact double value with ties to even, which is
what `format_number` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pattern(value: Column, pattern: str) -> Column:
    """Format with a decimal pattern such as '0.00' (no digit grouping)."""
    return F.call_function("format_number", value, F.lit(pattern))


def grouped_whole(value: Column) -> Column:
    """Round to a whole number and put '.' between groups of three digits."""
    return F.translate(F.format_number(value, 0), ",", ".")


def format_amount(value: Column, text: Column | None = None) -> Column:
    """Amount for reading: '-1.234.568' for -1234567.5.

    A null value gives the stored text unchanged when there is one (text that could not
    be read as a number), else an empty string.
    """
    fallback = F.coalesce(text, F.lit("")) if text is not None else F.lit("")
    return F.when(value.isNotNull(), grouped_whole(value)).otherwise(fallback)


def format_change(value: Column) -> Column:
    """Whole-number change with grouped digits; empty when null."""
    return F.coalesce(grouped_whole(value), F.lit(""))


def format_percent(ratio: Column) -> Column:
    """Ratio as a percentage with one decimal ('25.0%'), or 'N/A'."""
    return F.coalesce(F.concat(_pattern(ratio * 100, "0.0"), F.lit("%")), F.lit("N/A"))


def format_score(score: Column) -> Column:
    """Score with two decimals; null shows as '0.00'."""
    return _pattern(F.coalesce(score, F.lit(0.0)), "0.00")


def count_label(name: Column, count: Column) -> Column:
    """'name (1.234)': a facet value followed by its grouped line count."""
    return F.concat(name, F.lit(" ("), grouped_whole(count), F.lit(")"))
