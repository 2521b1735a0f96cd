"""Faceted exploration of the payments table: filters, totals, facet counts and pages.

Every filter is an exact match on stored text, and a year filter is written as a date
range so it reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import amount_of, count_label, equals_or_true, in_year, negative_part, payment_year, positive_part
from ..schema import EMPTY_CATEGORY, LEDGER_COLUMNS, NAME_DIMENSIONS
from .common import PageInfo, clamp_page_size, page_info_frame, paged, top_k

_FILTERS = ("year", "buyer", "vendor", "category")


def _check_exclude(exclude: str | None) -> None:
    if exclude is not None and exclude not in _FILTERS:
        raise ValueError(f"unknown filter {exclude!r}")


def filter_payments(payments: DataFrame, year: int | None = None, buyer: str | None = None,
                    vendor: str | None = None, category: str | None = None,
                    exclude: str | None = None) -> DataFrame:
    """Lines matching every given filter; `exclude` switches one filter off.

    Undated lines fail a year filter; null names never equal a given name.
    """
    _check_exclude(exclude)
    out = payments
    if year is not None and exclude != "year":
        out = out.where(in_year(F.col("payment_date"), year))
    for name, value in (("buyer", buyer), ("vendor", vendor), ("category", category)):
        if value is not None and exclude != name:
            out = out.where(F.col(name) == value)
    return out


def totals(lines: DataFrame) -> DataFrame:
    """Line count with net, positive and negative sums; sums over nothing are 0."""
    value = amount_of(lines)
    return lines.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(value), F.lit(0.0)).alias("net"),
        F.coalesce(F.sum(positive_part(value)), F.lit(0.0)).alias("positive"),
        F.coalesce(F.sum(negative_part(value)), F.lit(0.0)).alias("negative"),
    )


def facet_counts(payments: DataFrame, year: int | None = None, buyer: str | None = None,
                 vendor: str | None = None, category: str | None = None) -> DataFrame:
    """Lines per buyer, vendor and category value, each facet under every filter but its own.

    One scan: the year filter applies to every facet, so it is pushed to the scan; a
    line that fails two name filters counts nowhere and is dropped before the three
    facets are stacked. Partial aggregation runs before the shuffle, so a hot value
    costs one row per task.
    """
    scoped = payments if year is None else payments.where(in_year(F.col("payment_date"), year))
    ok = {
        "buyer": equals_or_true(F.col("buyer"), buyer),
        "vendor": equals_or_true(F.col("vendor"), vendor),
        "category": equals_or_true(F.col("category"), category),
    }
    failed = sum((F.when(cond, 0).otherwise(1) for cond in ok.values()), F.lit(0))
    scoped = scoped.where(failed <= 1)
    facets = []
    for name in NAME_DIMENSIONS:
        others = [cond for other, cond in ok.items() if other != name]
        facets.append(F.struct(F.lit(name).alias("facet"), F.col(name).alias("value"), (others[0] & others[1]).alias("ok")))
    stacked = scoped.select(F.explode(F.array(*facets)).alias("f")).select("f.*")
    return (
        stacked.where(F.col("ok") & F.col("value").isNotNull())
        .groupBy("facet", "value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def repair_lookup(values: DataFrame, fixes: DataFrame, column: str, out: str = "display_name") -> DataFrame:
    """Add `out`: the repaired spelling of `column` where a fix is known, else the value."""
    from ..functions.names import fixes_table

    table = fixes_table(fixes)
    joined = values.join(table, values[column] == table["bad_name"], "left")
    return joined.withColumn(out, F.coalesce(F.col("good_name"), F.col(column))).drop("bad_name", "good_name")


def facet_labels(counts: DataFrame, fixes: DataFrame) -> DataFrame:
    """Facet rows with a display name (repaired spelling) and 'name (1.234)' label."""
    named = repair_lookup(counts, fixes, "value")
    return named.select(
        "facet", "value", "row_count", "display_name", count_label(F.col("display_name"), F.col("row_count")).alias("label")
    )


def scope_by_selection(payments: DataFrame, buyer: str | None = None, category: str | None = None) -> DataFrame:
    """Exact buyer match and category-label match: '(empty)' selects null categories and those stored by that name."""
    out = payments
    if buyer is not None:
        out = out.where(F.col("buyer") == buyer)
    if category is not None:
        if category == EMPTY_CATEGORY:
            out = out.where(F.col("category").isNull() | (F.col("category") == EMPTY_CATEGORY))
        else:
            out = out.where(F.col("category") == category)
    return out


def available_years(payments: DataFrame, buyer: str | None = None, category: str | None = None) -> DataFrame:
    """Distinct calendar years of dated lines, optionally within a buyer or category."""
    scoped = scope_by_selection(payments, buyer, category)
    return scoped.where(F.col("payment_date").isNotNull()).select(payment_year(F.col("payment_date")).alias("year")).distinct()


def dimension_values(payments: DataFrame, dimension: str, limit: int = 1500) -> DataFrame:
    """The first `limit` distinct non-null values of one column in code-point order."""
    if dimension not in ("buyer", "vendor", "category", "invoice_no"):
        raise ValueError(f"unknown dimension {dimension!r}")
    values = payments.select(F.col(dimension).alias("value")).where(F.col("value").isNotNull()).distinct()
    return top_k(values, [F.col("value").asc()], limit)


def search_names(payments: DataFrame, dimension: str, text: str, limit: int = 50) -> DataFrame:
    """Distinct names containing `text`, ignoring case, first `limit` in code-point order."""
    if dimension not in NAME_DIMENSIONS:
        raise ValueError(f"unknown dimension {dimension!r}")
    names = payments.select(F.col(dimension).alias("name")).where(F.col("name").isNotNull()).distinct()
    found = names.where(F.contains(F.lower(F.col("name")), F.lower(F.lit(text))))
    return top_k(found, [F.col("name").asc()], limit)


def record_order(columns: list[str]) -> list[Column]:
    """Newest first (undated last), then every other column ascending with nulls last."""
    rest = [c for c in columns if c != "payment_date"]
    return [F.col("payment_date").desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in rest]]


def newest_records_page(payments: DataFrame, year: int | None = None, buyer: str | None = None,
                        vendor: str | None = None, category: str | None = None, page: int | None = 1,
                        page_size: int | None = 50, row_count: int | None = None) -> tuple[DataFrame, PageInfo]:
    """One page of filtered lines, newest first, numbered over the whole order; `row_count` saves counting them."""
    size = clamp_page_size(page_size, 50, 1, None)
    lines = filter_payments(payments, year, buyer, vendor, category).select(*LEDGER_COLUMNS)
    rows, info = paged(lines, record_order(list(LEDGER_COLUMNS)), page, size, at_least_one=False, row_count=row_count)
    return rows.select("position", *LEDGER_COLUMNS), info


def page_info(payments: DataFrame, year: int | None = None, buyer: str | None = None, vendor: str | None = None,
              category: str | None = None, page: int | None = 1, page_size: int | None = 50) -> DataFrame:
    """Matching line count, page count (0 when nothing matches) and the clamped page."""
    size = clamp_page_size(page_size, 50, 1, None)
    lines = filter_payments(payments, year, buyer, vendor, category)
    return page_info_frame(lines, page, size, at_least_one=False)
