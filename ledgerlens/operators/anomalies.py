"""Year-over-year anomaly detection on buyer-vendor-category spending series.

A series is one (buyer, vendor, category). Its yearly totals are compared with the
previous observed year; the relative change of each year is scored against the
median and median absolute deviation (MAD) of all of the series' changes, and large
outliers are flagged.

Plan shape: one aggregation to series-years (partial aggregation before the
shuffle, so a hot buyer or vendor costs no more than its number of series-years),
then one exchange on the series keys that serves every window (lag, count, median,
MAD). A series has at most one row per calendar year, so no window partition grows
with the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import amount_of, format_change, format_percent, format_score, payment_year
from ..schema import FLAGGED_COLUMNS, NAME_DIMENSIONS, SERIES_KEYS
from .common import PageInfo, clamp_page_size, paged, top_k, with_positions

# Constant that turns a MAD into a standard-deviation-like scale for the modified z-score.
MODIFIED_Z_FACTOR = 0.6745
# Smallest |prior total| a ratio is computed against.
MIN_PRIOR_FOR_RATIO = 1e-6

_KEYS = list(SERIES_KEYS)


@dataclass(frozen=True)
class Thresholds:
    """The outlier rule: every condition must hold."""

    min_years: int = 4
    min_pct: float = 0.25
    min_z: float = 3.5
    min_prior: float = 2_000_000.0
    min_change: float = 5_000_000.0


DEFAULT_THRESHOLDS = Thresholds()


def series_years(payments: DataFrame) -> DataFrame:
    """Net amount per calendar year and series over dated lines with all three keys.

    A group whose amounts are all unreadable keeps a null total.
    """
    keyed = payments.where(
        F.col("payment_date").isNotNull() & F.col("buyer").isNotNull() & F.col("vendor").isNotNull()
        & F.col("category").isNotNull()
    )
    return keyed.groupBy(payment_year(F.col("payment_date")).alias("year"), *_KEYS).agg(
        F.sum(amount_of(payments)).alias("actual_real")
    )


def _series_window() -> Window:
    return Window.partitionBy(*_KEYS)


def year_over_year(yearly: DataFrame) -> DataFrame:
    """Prior observed year's total, the change and the change relative to |prior|."""
    prior = F.lag("actual_real").over(_series_window().orderBy("year"))
    with_prior = yearly.withColumn("prior_real", prior)
    change = F.col("actual_real") - F.col("prior_real")
    ratio = F.when(
        change.isNotNull() & (F.abs(F.col("prior_real")) >= MIN_PRIOR_FOR_RATIO), change / F.abs(F.col("prior_real"))
    )
    return with_prior.select(
        "year", *_KEYS, "actual_real", "prior_real", change.alias("yoy_real_change"), ratio.alias("yoy_real_pct")
    )


def _with_statistics(changes: DataFrame) -> DataFrame:
    """Add series_year_count, median_pct and mad to every series-year row."""
    w = _series_window()
    stats = changes.withColumn("series_year_count", F.count(F.lit(1)).over(w)).withColumn(
        "median_pct", F.median("yoy_real_pct").over(w)
    )
    return stats.withColumn("mad", F.median(F.abs(F.col("yoy_real_pct") - F.col("median_pct"))).over(w))


def series_statistics(yearly: DataFrame) -> DataFrame:
    """One row per series: observed years, median ratio and MAD of the ratios."""
    stats = _with_statistics(year_over_year(yearly))
    return stats.groupBy(*_KEYS).agg(
        F.first("series_year_count").alias("series_year_count"),
        F.first("median_pct").alias("median_pct"),
        F.first("mad").alias("mad"),
    )


def score_series(yearly: DataFrame) -> DataFrame:
    """Every series-year with direction, size of change, ranking score and modified z-score."""
    stats = _with_statistics(year_over_year(yearly))
    change = F.col("yoy_real_change")
    ratio = F.col("yoy_real_pct")
    direction = F.when(change > 0, "increase").when(change < 0, "decrease").otherwise("flat")
    zscore = F.when(
        ratio.isNotNull() & F.col("mad").isNotNull() & (F.col("mad") != 0),
        F.lit(MODIFIED_Z_FACTOR) * (ratio - F.col("median_pct")) / F.col("mad"),
    )
    return stats.select(
        "year",
        *_KEYS,
        "actual_real",
        "prior_real",
        "yoy_real_change",
        "yoy_real_pct",
        F.abs(change).alias("abs_change_real"),
        direction.alias("direction"),
        F.coalesce(F.abs(ratio), F.abs(change)).alias("anomaly_score"),
        "series_year_count",
        "median_pct",
        "mad",
        zscore.alias("modified_zscore"),
    )


def flag_anomalies(scored: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Series-years that pass every gate of the outlier rule; a null fails its gate."""
    t = thresholds
    keep = (
        (F.col("series_year_count") >= t.min_years)
        & (F.abs("yoy_real_pct") >= t.min_pct)
        & (F.abs("modified_zscore") >= t.min_z)
        & (F.abs("prior_real") >= t.min_prior)
        & (F.abs("yoy_real_change") >= t.min_change)
    )
    return scored.where(F.coalesce(keep, F.lit(False))).select(*FLAGGED_COLUMNS)


def detect_anomalies(payments: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Payments straight to the flagged table."""
    return flag_anomalies(score_series(series_years(payments)), thresholds)


def filter_anomalies(flagged: DataFrame, year: int | None = None, direction: str | None = None,
                     dimension: str | None = None, value: str | None = None) -> DataFrame:
    """Optional equality filters on year, direction and one key column."""
    out = flagged
    if year is not None:
        out = out.where(F.col("year") == int(year))
    if direction is not None:
        out = out.where(F.col("direction") == direction)
    if dimension is not None and value is not None:
        if dimension not in NAME_DIMENSIONS:
            raise ValueError(f"unknown dimension {dimension!r}")
        out = out.where(F.col(dimension) == value)
    return out


def ranking_order() -> list[Column]:
    """Rows with a ratio first, strongest score, largest change, then the key."""
    return [
        F.col("yoy_real_pct").isNull().asc(),
        F.col("anomaly_score").desc_nulls_last(),
        F.col("abs_change_real").desc_nulls_last(),
        F.col("year").asc_nulls_last(),
        *[F.col(k).asc_nulls_last() for k in _KEYS],
    ]


def rank_anomalies(flagged: DataFrame, year: int | None = None, direction: str | None = None,
                   dimension: str | None = None, value: str | None = None, page: int | None = 1,
                   page_size: int | None = 100) -> tuple[DataFrame, PageInfo]:
    """One page of filtered flags, strongest first; `rank` numbers the whole order."""
    size = clamp_page_size(page_size, 100, 25, 500)
    scoped = filter_anomalies(flagged, year, direction, dimension, value)
    rows, info = paged(scoped, ranking_order(), page, size, at_least_one=True, name="rank")
    return rows.select("rank", *FLAGGED_COLUMNS), info


def anomaly_history(flagged: DataFrame, yearly: DataFrame) -> DataFrame:
    """Each flag with its series' yearly totals as a year-ordered list; null totals show as 0.

    Only the flagged series' yearly rows are read (semi join), and a list never holds
    more than one entry per calendar year.
    """
    keys = flagged.select(*_KEYS).distinct()
    relevant = yearly.join(keys, _KEYS, "left_semi")
    entry = F.struct(F.col("year").cast("int").alias("year"), F.coalesce("actual_real", F.lit(0.0)).alias("amount"))
    lists = relevant.groupBy(*_KEYS).agg(F.sort_array(F.collect_list(entry)).alias("history"))
    out = flagged.select("year", *_KEYS).join(lists, _KEYS, "left")
    empty = F.array().cast("array<struct<year:int,amount:double>>")
    return out.select("year", *_KEYS, F.coalesce("history", empty).alias("history"))


def anomaly_summary(flagged: DataFrame, dimension: str | None = None, value: str | None = None) -> DataFrame:
    """Flags and summed absolute change per year, in total and for increases and decreases."""
    scoped = filter_anomalies(flagged, dimension=dimension, value=value)
    up = F.col("direction") == "increase"
    down = F.col("direction") == "decrease"
    return scoped.groupBy("year").agg(
        F.count(F.lit(1)).alias("flagged"),
        F.coalesce(F.sum("abs_change_real"), F.lit(0.0)).alias("abs_change"),
        F.count_if(up).alias("increases"),
        F.coalesce(F.sum(F.when(up, F.col("abs_change_real")).otherwise(0.0)), F.lit(0.0)).alias("increase_change"),
        F.count_if(down).alias("decreases"),
        F.coalesce(F.sum(F.when(down, F.col("abs_change_real")).otherwise(0.0)), F.lit(0.0)).alias("decrease_change"),
    )


_NUMERIC = {"year", "actual_real", "prior_real", "yoy_real_change", "yoy_real_pct", "abs_change_real", "anomaly_score"}
_TEXT = {"buyer", "vendor", "category", "direction"}


def sort_anomalies(flagged: DataFrame, column: str, ascending: bool = True) -> DataFrame:
    """The whole flagged table sorted by one column, numbered from 1.

    Numbers sort by value; text by the Unicode root collation at primary strength, so
    case and accents are ignored. Nulls go last either way; ties fall back to the key.
    """
    if column in _NUMERIC:
        key = F.col(column)
    elif column in _TEXT:
        key = F.collate(F.col(column), "UNICODE_CI_AI")
    else:
        raise ValueError(f"unknown anomaly column {column!r}")
    first = key.asc_nulls_last() if ascending else key.desc_nulls_last()
    tie = [F.col("year").asc_nulls_last(), *[F.col(k).asc_nulls_last() for k in _KEYS]]
    return with_positions(flagged, [first, *tie], "position").select("position", *FLAGGED_COLUMNS)


def anomaly_filter_values(flagged: DataFrame, dimension: str = "category", limit: int = 1500) -> DataFrame:
    """Choices for the anomaly filters: flagged years, and the first values of one dimension."""
    if dimension not in NAME_DIMENSIONS:
        raise ValueError(f"unknown dimension {dimension!r}")
    years = flagged.select("year").distinct()  # as few as the calendar has, so one task can number them
    year_rows = years.select(
        F.lit("year").alias("facet"), F.row_number().over(Window.orderBy("year")).alias("position"),
        F.col("year").cast("string").alias("value"),
    )
    names = flagged.select(F.col(dimension).alias("value")).where(F.col("value").isNotNull()).distinct()
    name_rows = top_k(names, [F.col("value").asc()], limit).select(F.lit(dimension).alias("facet"), "position", "value")
    return year_rows.unionByName(name_rows)


def format_anomaly_figures(flagged: DataFrame) -> DataFrame:
    """Change, ratio and score of each flag as display text."""
    return flagged.select(
        "year",
        *_KEYS,
        format_change(F.col("yoy_real_change")).alias("change_text"),
        format_percent(F.col("yoy_real_pct")).alias("pct_text"),
        format_score(F.col("anomaly_score")).alias("score_text"),
    )


def flag_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Flags present on exactly one side: 'new' when only after, 'dropped' when only before."""
    key = ["year", *_KEYS]
    left = before.select(*key, F.col("anomaly_score").alias("score_before"), F.lit(True).alias("_before"))
    right = after.select(*key, F.col("anomaly_score").alias("score_after"), F.lit(True).alias("_after"))
    joined = left.join(right, key, "full_outer")
    change = F.when(F.col("_before").isNull(), F.lit("new")).when(F.col("_after").isNull(), F.lit("dropped"))
    return joined.where(change.isNotNull()).select(*key, change.alias("change"), "score_before", "score_after")
