"""What to look at next: the lines behind a flagged change, and how the running year compares."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import amount_of, payment_year
from ..schema import SERIES_KEYS
from .anomalies import series_years
from .common import with_positions


def explain_anomalies(payments: DataFrame, flagged: DataFrame) -> DataFrame:
    """The invoice lines of each flag's year and of the year it is compared with, strongest contribution first.

    A line adds its amount to the change if it is of the flagged year and takes it away if of
    the earlier one; unreadable amounts contribute 0. So a flag's contributions sum to its change.

    All lines are sorted together over ranges, and a flag's lines are numbered from its first
    one on, so a flag of very many lines is spread over tasks.
    """
    by_year = Window.partitionBy(*SERIES_KEYS).orderBy("year")
    observed = series_years(payments).select("year", *SERIES_KEYS, F.lag("year").over(by_year).alias("prior_year"))
    flags = flagged.join(observed, ["year", *SERIES_KEYS]).select(
        "year", *SERIES_KEYS, "direction", "yoy_real_change",
        F.explode(F.array(F.struct(F.col("year").alias("line_year"), F.lit(1).alias("sign")),
                          F.struct(F.col("prior_year").alias("line_year"), F.lit(-1).alias("sign")))).alias("side"),
    ).select("*", "side.line_year", "side.sign").drop("side")
    lines = payments.select(*SERIES_KEYS, payment_year(F.col("payment_date")).alias("line_year"), "payment_date", "invoice_no",
                            amount_of(payments).alias("amount"))
    joined = lines.join(flags, [*SERIES_KEYS, "line_year"]).withColumn("contribution", F.coalesce(F.col("amount") * F.col("sign"), F.lit(0.0)))
    strongest = F.when(F.col("direction") == "increase", -F.col("contribution")).otherwise(F.col("contribution"))
    flag = ["year", *SERIES_KEYS]
    order = [*flag, "strength", *[F.col(c).asc_nulls_last() for c in ("payment_date", "invoice_no", "amount")]]
    numbered = with_positions(joined.withColumn("strength", strongest), [F.col(c) if isinstance(c, str) else c for c in order], "place")
    first = numbered.groupBy(*flag).agg(F.min("place").alias("first"))
    return numbered.join(first, flag).select(
        *flag, (F.col("place") - F.col("first") + 1).alias("position"), "payment_date", "invoice_no", "amount",
        "contribution", (F.col("contribution") / F.col("yoy_real_change")).alias("share"),
    )


def year_to_date_changes(payments: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Each series' sum from 1 January to `as_of`, by default the newest date, against the same part of the year before."""
    if as_of is None:
        as_of = payments.agg(F.max("payment_date")).first()[0] or dt.date.today()
    leap_day = (as_of.month, as_of.day) == (2, 29)
    before = as_of.replace(year=as_of.year - 1, day=28 if leap_day else as_of.day)
    within = lambda end: F.col("payment_date").between(F.lit(end.replace(month=1, day=1)), F.lit(end))
    total = lambda end: F.coalesce(F.sum(F.when(within(end), F.col("value"))), F.lit(0.0))
    lines = payments.select(*SERIES_KEYS, "payment_date", amount_of(payments).alias("value")).where(within(as_of) | within(before))
    for key in SERIES_KEYS:
        lines = lines.where(F.col(key).isNotNull())
    change = F.col("current_amount") - F.col("prior_amount")
    return lines.groupBy(*SERIES_KEYS).agg(total(as_of).alias("current_amount"), total(before).alias("prior_amount")).select(
        "*", change.alias("change"), F.when(F.abs("prior_amount") >= 0.000001, change / F.abs("prior_amount")).alias("change_pct"))
