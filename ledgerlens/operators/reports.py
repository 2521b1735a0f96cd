"""Spending reports: one buyer split by category, or one category split by buyer.

Modes:
  by_buyer    - lines of the selected buyer, grouped by category label
  by_category - lines of the selected category label, grouped by buyer

A category label is the category, or '(empty)' when it is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import amount_of, category_label, in_year, negative_part, payment_year, positive_part
from ..plans.context import stored
from .common import top_k, with_positions
from .explore import scope_by_selection

MODES = ("by_buyer", "by_category")
TOP_SERIES = 12


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"unknown report mode {mode!r}")


def dimension_summary(payments: DataFrame, dimension: str) -> DataFrame:
    """Net sum and line count per buyer (null buyers left out) or per category label; the grand total has a null label."""
    if dimension == "buyer":
        lines = payments.where(F.col("buyer").isNotNull())
        label = F.col("buyer")
    elif dimension == "category":
        lines = payments
        label = category_label(F.col("category"))
    else:
        raise ValueError(f"unknown dimension {dimension!r}")
    groups = lines.groupBy(label.alias("label")).agg(
        F.sum(amount_of(payments)).alias("net"), F.count(F.lit(1)).alias("row_count")
    )
    total = groups.agg(F.coalesce(F.sum("net"), F.lit(0.0)).alias("net"), F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"))
    return groups.union(total.select(F.lit(None).cast("string").alias("label"), "net", "row_count"))


def report_lines(payments: DataFrame, mode: str, selection: str | None = None, year: int | None = None) -> DataFrame:
    """The lines a report's totals cover: the mode's own selection and the year."""
    _check_mode(mode)
    if mode == "by_buyer":
        lines = scope_by_selection(payments, buyer=selection)
    else:
        lines = scope_by_selection(payments, category=selection)
    if year is not None:
        lines = lines.where(in_year(F.col("payment_date"), year))
    return lines


def _group_label(mode: str):
    return category_label(F.col("category")) if mode == "by_buyer" else F.col("buyer")


def report_totals(payments: DataFrame, mode: str, selection: str | None = None, year: int | None = None) -> DataFrame:
    """Net, positive and negative sums and line count per group, net descending."""
    lines = report_lines(payments, mode, selection, year)
    value = amount_of(payments)
    grouped = lines.groupBy(_group_label(mode).alias("label")).agg(
        F.sum(value).alias("net"),
        F.coalesce(F.sum(positive_part(value)), F.lit(0.0)).alias("positive"),
        F.coalesce(F.sum(negative_part(value)), F.lit(0.0)).alias("negative"),
        F.count(F.lit(1)).alias("row_count"),
    )
    order = [F.col("net").desc_nulls_last(), F.col("label").asc_nulls_last()]
    numbered = with_positions(grouped, order)
    return numbered.select(F.col("position").cast("int").alias("position"), "label", "net", "positive", "negative", "row_count")


def report_grand_total(payments: DataFrame, mode: str, selection: str | None = None, year: int | None = None) -> DataFrame:
    """The report's footer: one row, also when no line qualifies."""
    lines = report_lines(payments, mode, selection, year)
    value = amount_of(payments)
    return lines.agg(
        F.coalesce(F.sum(value), F.lit(0.0)).alias("net"),
        F.coalesce(F.sum(positive_part(value)), F.lit(0.0)).alias("positive"),
        F.coalesce(F.sum(negative_part(value)), F.lit(0.0)).alias("negative"),
        F.count(F.lit(1)).alias("row_count"),
    )


def yearly_series(payments: DataFrame, mode: str, buyer: str | None = None, category: str | None = None) -> DataFrame:
    """Net per year and series over both selections and all years; undated lines skipped."""
    _check_mode(mode)
    lines = scope_by_selection(payments, buyer=buyer, category=category).where(F.col("payment_date").isNotNull())
    return lines.groupBy(payment_year(F.col("payment_date")).alias("year"), _group_label(mode).alias("series")).agg(
        F.coalesce(F.sum(amount_of(payments)), F.lit(0.0)).alias("net")
    )


def top_series(series: DataFrame, n: int = TOP_SERIES) -> DataFrame:
    """The `n` series with the largest signed total; ties to the earlier first year, then the name."""
    per = series.where(F.col("series").isNotNull()).groupBy("series").agg(
        F.sum("net").alias("total"), F.min("year").alias("first_year")
    )
    order = [F.col("total").desc_nulls_last(), F.col("first_year").asc(), F.col("series").asc()]
    return top_k(per, order, n).select("position", "series", "total", "first_year")


def dense_trend_matrix(series: DataFrame, n: int = TOP_SERIES) -> DataFrame:
    """Top series against every year of the scope, with 0 where a series has no row.

    `series` is stored first, so that the payments are read and summed only once. The list of distinct years is bounded by the calendar, so it is fetched and laid
    out as literals; the top series are at most `n` rows.
    """
    series = stored(series, "yearly-series")
    top = top_series(series, n).select("series")
    years = sorted(r["year"] for r in series.select("year").distinct().collect())
    if not years:
        return top.select("series", F.lit(None).cast("int").alias("year"), F.lit(None).cast("double").alias("net")).limit(0)
    grid = top.select("series", F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("year"))
    cells = series.join(F.broadcast(top), "series", "left_semi")
    joined = grid.join(cells, ["series", "year"], "left")
    return joined.select("series", F.col("year").cast("int").alias("year"), F.coalesce("net", F.lit(0.0)).alias("net"))
