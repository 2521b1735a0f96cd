"""Spending checks by buyer: purchases split below a tender limit, and months without payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import amount_of

# Earlier dates are mostly typing slips, so coverage is judged from here on.
COVERED_FROM = dt.date(2017, 1, 1)


def split_purchases(payments: DataFrame, limit: float = 5_000_000, days: int = 30) -> DataFrame:
    """Dates up to which a buyer's small invoices from one vendor reach `limit` within `days` days.

    An invoice is all lines of one buyer, vendor, date and number; it is small if it sums to
    more than 0 and less than `limit`. Invoices are added up per day before periods are looked
    at, so a pair of buyer and vendor has at most one row for each day there. Amounts are
    summed as exact decimals with twelve places; one of 10 ** 26 or more makes its invoice large.
    """
    usable = payments.where("payment_date is not null and buyer is not null and vendor is not null").where(F.col("invoice_no").rlike(r"\S"))
    lines = usable.select("buyer", "vendor", "payment_date", "invoice_no", amount_of(payments).alias("value"))
    exact = F.col("value").try_cast("decimal(38,12)")
    invoices = lines.groupBy("buyer", "vendor", "payment_date", "invoice_no").agg(
        F.try_sum(exact).alias("amount"), F.count_if(F.col("value").isNotNull() & exact.isNull()).alias("beyond"))
    small = invoices.where((F.col("beyond") == 0) & (F.col("amount") > 0) & (F.col("amount") < F.lit(limit).cast("decimal(38,12)")))
    daily = small.groupBy("buyer", "vendor", "payment_date").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("amount").alias("amount"), F.max("amount").alias("top"))
    period = Window.partitionBy("buyer", "vendor").orderBy(F.unix_date("payment_date")).rangeBetween(1 - days, 0)
    sums = daily.select("buyer", "vendor", "payment_date", F.sum("invoices").over(period).alias("invoice_count"),
                        F.sum("amount").over(period).alias("total"), F.max("top").over(period).alias("largest"))
    return sums.where(F.col("total") >= F.lit(limit).cast("decimal(38,12)")).select(
        "buyer", "vendor", "payment_date", "invoice_count", F.col("total").cast("double").alias("total"), F.col("largest").cast("double").alias("largest"))


def reporting_gaps(payments: DataFrame, until: dt.date | None = None) -> DataFrame:
    """Unbroken runs of months in which a buyer has no line, from its first month on to that of `until`, by default the newest date.

    Lines are counted per buyer and month first, so a buyer has at most one row a month
    when its months are put in order.
    """
    if until is None:
        until = payments.agg(F.max("payment_date")).first()[0] or COVERED_FROM
    last = until.year * 12 + until.month - 1
    month = F.year("payment_date") * 12 + F.month("payment_date") - 1
    dated = payments.where(F.col("buyer").isNotNull() & F.col("payment_date").between(F.lit(COVERED_FROM), F.last_day(F.lit(until))))
    months = dated.groupBy("buyer", month.alias("month")).agg(F.count(F.lit(1)).alias("lines"))
    following = F.lead("month", 1, last + 1).over(Window.partitionBy("buyer").orderBy("month"))
    runs = months.withColumn("following", following).withColumn("usual_lines", F.median("lines").over(Window.partitionBy("buyer")))
    label = lambda m: F.format_string("%04d-%02d", F.floor(m / 12).cast("int"), m % 12 + 1)
    return runs.where("following - month > 1").select(
        "buyer", label(F.col("month") + 1).alias("gap_from"), label(F.col("following") - 1).alias("gap_to"),
        (F.col("following") - F.col("month") - 1).alias("months"), (F.col("following") == last + 1).alias("still_open"), "usual_lines")


def findings_by_buyer(doubles: DataFrame, splits: DataFrame, flags: DataFrame, gaps: DataFrame) -> DataFrame:
    """One row per buyer with a finding in any of the four checks, each summed up; 0 where a check found nothing."""
    n = F.count(F.lit(1))
    parts = [
        doubles.groupBy("buyer").agg(F.sum("excess").alias("double_paid")),
        splits.groupBy("buyer").agg(n.alias("split_findings")),
        flags.groupBy("buyer").agg(n.alias("anomalies"), F.sum("abs_change_real").alias("anomaly_change")),
        gaps.groupBy("buyer").agg(F.sum("months").alias("gap_months")),
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part, allowMissingColumns=True)
    figures = ("double_paid", "split_findings", "anomalies", "anomaly_change", "gap_months")
    return found.groupBy("buyer").agg(*[F.sum(c).alias(c) for c in figures]).na.fill(0)
