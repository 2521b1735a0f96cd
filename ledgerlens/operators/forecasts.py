"""What each buyer will have spent by the end of the running year.

Three estimates are mixed: last year's total again, this year's spending at the same pace to
the end, and this year's spending plus what last year still brought after the same day. The
weights are those that would have erred least in the years before, over all buyers together.
A few years can favour a mix by chance, so a mix must have erred clearly less than the best
single estimate to be used in its place.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import amount_of, payment_year

# Earlier years that the weights are learned from.
LEARNED_YEARS = 5
# A mix is used if its error was below this share of that of the best single estimate.
CLEARLY_LESS = 0.95
# Weights of the three estimates, in quarters.
MIXES = [(a / 4, b / 4, (4 - a - b) / 4) for a in range(5) for b in range(5 - a)]


def _same_day(as_of: dt.date, year: int) -> dt.date:
    """`as_of` in another year; 28 February stands for the 29th."""
    return as_of.replace(year=year, day=28 if (as_of.month, as_of.day) == (2, 29) else as_of.day)


def spending_to_date(payments: DataFrame, as_of: dt.date, years: int = LEARNED_YEARS + 1) -> DataFrame:
    """Per buyer and year, up to `as_of`: what was spent by that day of the year and in all, beside the same of the year before.

    All later steps work on this table, which has one row per buyer and year. `seen` counts the
    lines by that day and those of the year before.
    """
    first = dt.date(as_of.year - years, 1, 1)
    value = F.coalesce(amount_of(payments), F.lit(0.0))
    by_day = F.month("payment_date") * 100 + F.day("payment_date") <= as_of.month * 100 + as_of.day
    yearly = payments.where(F.col("buyer").isNotNull() & F.col("payment_date").between(F.lit(first), F.lit(as_of))).groupBy(
        "buyer", payment_year(F.col("payment_date")).alias("year")).agg(
        F.sum(F.when(by_day, value).otherwise(0.0)).alias("spent"), F.sum(value).alias("total"), F.count_if(by_day).alias("early"), F.count(F.lit(1)).alias("lines"))
    none = F.lit(None).cast("double")
    sides = F.array(
        F.struct("year", "spent", "total", none.alias("prior_spent"), none.alias("prior_total"), F.col("early").alias("seen")),
        F.struct((F.col("year") + 1).alias("year"), none.alias("spent"), none.alias("total"), F.col("spent").alias("prior_spent"),
                 F.col("total").alias("prior_total"), F.col("lines").alias("seen")))
    both = yearly.select("buyer", F.inline(sides)).where(F.col("year") <= as_of.year).groupBy("buyer", "year")
    return both.agg(*[F.sum(c).alias(c) for c in ("spent", "total", "prior_spent", "prior_total", "seen")]).na.fill(0.0, ["spent", "total"])


def _estimates(as_of: dt.date) -> tuple[Column, Column, Column]:
    """Last year again, the same pace, and last year's rest, each null without what it needs."""
    year = F.col("year")
    days = F.dayofyear(F.make_date(year, F.lit(12), F.lit(31)))
    passed = F.dayofyear(F.make_date(year, F.lit(as_of.month), F.lit(_same_day(as_of, 2001).day)))
    return F.col("prior_total"), F.col("spent") * days / passed, F.col("spent") + F.col("prior_total") - F.col("prior_spent")


def _mixed(as_of: dt.date, weights: tuple[float, float, float]) -> Column:
    """The mix of the estimates; a buyer without a year before keeps its pace."""
    parts = _estimates(as_of)
    return F.coalesce(sum(w * p for w, p in zip(weights, parts)), parts[1])


def _best_mix(errors: Sequence[float]) -> tuple[float, float, float]:
    """The weights to use, given the past error of each of `MIXES`."""
    ranked = sorted(zip(errors, MIXES))
    single = next((error, mix) for error, mix in ranked if max(mix) == 1)
    return ranked[0][1] if ranked[0][0] < CLEARLY_LESS * single[0] else single[1]


def year_end_forecast(to_date: DataFrame, as_of: dt.date) -> DataFrame:
    """Each buyer's spending by `as_of` and its forecast for that whole year; `to_date` is what `spending_to_date` gives, best stored.

    The weights come from the years before alone, in one pass over all buyers.
    """
    if (as_of.month, as_of.day) == (12, 31):
        forecast = F.col("spent")
    else:
        past = to_date.where(F.col("year").between(as_of.year - LEARNED_YEARS, as_of.year - 1) & F.col("prior_total").isNotNull())
        errors = past.agg(*[F.sum(F.abs(_mixed(as_of, m) - F.col("total"))) for m in MIXES]).first()
        forecast = _mixed(as_of, _best_mix(errors) if errors[0] is not None else (0.0, 1.0, 0.0))
    return to_date.where((F.col("year") == as_of.year) & (F.col("seen") > 0)).select("buyer", "spent", forecast.alias("forecast"))


def past_errors(to_date: DataFrame, as_of: dt.date, years: int = 3) -> DataFrame:
    """The summed absolute errors that forecasts on the same day of the last years had, beside those of two plain rules.

    `to_date` must reach back `years` years more than a forecast needs.
    """
    reports = []
    for year in range(as_of.year - years, as_of.year):
        day = _same_day(as_of, year)
        again, pace, _ = _estimates(day)
        truth = to_date.where(F.col("year") == year).select("buyer", "total", F.coalesce(again, F.lit(0.0)).alias("again"), pace.alias("pace"))
        error = lambda column: F.sum(F.abs(F.col(column) - F.col("total")))
        reports.append(year_end_forecast(to_date, day).join(truth, "buyer").agg(
            F.lit(year).alias("year"), error("forecast").alias("error"), error("again").alias("error_of_last_year_again"), error("pace").alias("error_of_same_pace")))
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out
