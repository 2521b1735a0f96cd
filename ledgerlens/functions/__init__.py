"""Scalar column expressions used by the ledger operators."""

from .formatting import count_label, format_amount, format_change, format_percent, format_score, grouped_whole
from .values import (
    amount_of,
    amount_value,
    category_label,
    equals_or_true,
    finite,
    in_range,
    in_year,
    negative_part,
    payment_year,
    positive_part,
    text_date,
)

__all__ = [
    "amount_of",
    "amount_value",
    "category_label",
    "count_label",
    "equals_or_true",
    "finite",
    "format_amount",
    "format_change",
    "format_percent",
    "format_score",
    "grouped_whole",
    "in_range",
    "in_year",
    "negative_part",
    "payment_year",
    "positive_part",
    "text_date",
]
