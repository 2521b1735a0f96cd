"""Spending totals at every grouping level, and the screens' answers from them.

A level is any subset of year, buyer, vendor and category. Lines are summed once to the finest
level, and all other levels come from that. A request for totals needs the columns it filters by
and those it groups by: the level of just these columns is the smallest that can answer it, and
as the table is stored by level, nothing else is read.
"""

from __future__ import annotations

from functools import reduce
from itertools import compress, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import amount_of, category_label, negative_part, payment_year, positive_part
from ..plans.context import stored
from ..schema import NAME_DIMENSIONS
from .common import with_positions

COLUMNS = ("year", *NAME_DIMENSIONS)
LEVELS = [",".join(compress(COLUMNS, used)) for used in product((False, True), repeat=len(COLUMNS))]
SUMMARY = "level string, year int, buyer string, vendor string, category string, row_count long, amount_count long, net double, positive double, negative double"
_FIGURES = ("row_count", "amount_count", "positive", "negative")


def summarise(payments: DataFrame) -> DataFrame:
    """Line counts and sums per level and combination of its columns: see SUMMARY.

    A null within a level is a value of its own; columns outside it are null. The grand
    total, level '', is there even for an empty table.
    """
    value = amount_of(payments)
    finest = stored(payments.groupBy(payment_year(F.col("payment_date")).alias("year"), *NAME_DIMENSIONS).agg(
        F.count(F.lit(1)).alias("row_count"), F.count(value).alias("amount_count"),
        F.sum(positive_part(value)).alias("positive"), F.sum(negative_part(value)).alias("negative")), "finest-summary")
    sums = [F.sum(c).alias(c) for c in _FIGURES]
    grouped = finest.cube(*COLUMNS).agg(F.grouping_id(*COLUMNS).alias("missing"), *sums).where(F.col("missing") < 2 ** len(COLUMNS) - 1)
    # A set bit says that a column is not part of the level; the first column has the highest bit.
    level = F.element_at(F.array(*[F.lit(n) for n in reversed(LEVELS)]), (F.col("missing") + 1).cast("int"))
    total = finest.agg(*sums).select(F.lit("").alias("level"), *[F.lit(None).alias(c) for c in COLUMNS], *_FIGURES)
    every = grouped.select(level.alias("level"), *COLUMNS, *_FIGURES).union(total)
    filled = {c: F.coalesce(c, F.lit(0)) for c in _FIGURES} | {"net": F.coalesce(F.col("positive") + F.col("negative"), F.lit(0))}
    return every.select(*[filled.get(n, F.col(n)).cast(t).alias(n) for n, t in (c.split() for c in SUMMARY.split(", "))])


def save_summary(payments: DataFrame, path: str) -> None:
    """Writes the summary with one folder for each level."""
    summarise(payments).withColumn("folder", _folder(F.col("level"))).write.partitionBy("folder").parquet(path)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{SUMMARY}, folder string").parquet(path)


def _folder(level: Column) -> Column:
    return F.when(level == "", "total").otherwise(F.translate(level, ",", "-"))


def answer(summary: DataFrame, filters: dict, *columns: str) -> DataFrame:
    """Rows of the smallest level that has `columns` and those of `filters`; filters without a value don't count."""
    used = {c: v for c, v in filters.items() if v is not None}
    level = ",".join(c for c in COLUMNS if c in used or c in columns)
    rows = summary.where((F.col("folder") == _folder(F.lit(level))) & (F.col("level") == level))
    return reduce(lambda df, f: df.where(F.col(f[0]) == F.lit(f[1])), used.items(), rows)


def _sums() -> list[Column]:
    return [F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("net", "positive", "negative")]


def totals(summary: DataFrame, year: int | None = None, buyer: str | None = None, vendor: str | None = None, category: str | None = None) -> DataFrame:
    """As `explore.totals` over filtered lines."""
    rows = answer(summary, {"year": year, "buyer": buyer, "vendor": vendor, "category": category})
    return rows.agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"), *_sums())


def facet_counts(summary: DataFrame, year: int | None = None, buyer: str | None = None, vendor: str | None = None, category: str | None = None) -> DataFrame:
    """As `explore.facet_counts`: lines per value of each dimension, under every filter but its own."""
    filters = {"year": year, "buyer": buyer, "vendor": vendor, "category": category}
    facets = [
        answer(summary, filters | {name: None}, name).where(F.col(name).isNotNull()).groupBy(F.lit(name).alias("facet"), F.col(name).alias("value"))
        .agg(F.sum("row_count").alias("row_count")) for name in NAME_DIMENSIONS]
    return reduce(DataFrame.union, facets)


def report_totals(summary: DataFrame, mode: str, selection: str | None = None, year: int | None = None) -> DataFrame:
    """As `reports.report_totals`: one buyer by category label, or one category label by buyer."""
    if mode == "by_buyer":
        rows, label = answer(summary, {"year": year, "buyer": selection}, "category"), category_label(F.col("category"))
    elif mode == "by_category":
        rows, label = answer(summary, {"year": year}, "buyer", *(["category"] if selection is not None else [])), F.col("buyer")
        if selection is not None:
            rows = rows.where(category_label(F.col("category")) == selection)
    else:
        raise ValueError(f"unknown report mode {mode!r}")
    net, positive, negative = _sums()
    grouped = rows.groupBy(label.alias("label")).agg(
        F.when(F.sum("amount_count") > 0, net).alias("net"), positive, negative, F.sum("row_count").alias("row_count"))
    numbered = with_positions(grouped, [F.col("net").desc_nulls_last(), F.col("label").asc_nulls_last()])
    return numbered.select(F.col("position").cast("int").alias("position"), "label", "net", "positive", "negative", "row_count")
