"""What a buyer usually pays a vendor, and which payments lie far above it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import amount_of
from .anomalies import MODIFIED_Z_FACTOR


def usual_payments(payments: DataFrame, min_payments: int = 4) -> DataFrame:
    """Per buyer and vendor, the median of the amounts above 0 (`usual`) and the median distance from it (`mad`).

    Pairs with fewer than `min_payments` such amounts, or with a `mad` of 0, are left out. Equal
    amounts are counted before medians are taken, so a busy pair costs as much as its distinct amounts.
    """
    value = amount_of(payments)
    counted = payments.where("buyer is not null and vendor is not null").select("buyer", "vendor", value.alias("value")).where("value > 0").groupBy(
        "buyer", "vendor", "value").agg(F.count(F.lit(1)).alias("times"))
    median = lambda column: F.percentile(column, 0.5, F.col("times"))
    usual = counted.groupBy("buyer", "vendor").agg(median("value").alias("usual"), F.sum("times").alias("payments")).where(F.col("payments") >= min_payments)
    distances = counted.join(usual, ["buyer", "vendor"]).withColumn("distance", F.abs(F.col("value") - F.col("usual")))
    return distances.groupBy("buyer", "vendor", "usual").agg(median("distance").alias("mad")).where("mad > 0")


def unusual_payments(lines: DataFrame, usual: DataFrame, min_z: float = 3.5) -> DataFrame:
    """The lines whose amount has a modified z-score of at least `min_z` among what their buyer usually pays their vendor."""
    zscore = F.lit(MODIFIED_Z_FACTOR) * (F.col("amount") - F.col("usual")) / F.col("mad")
    scored = lines.withColumn("amount", amount_of(lines)).join(usual, ["buyer", "vendor"]).withColumn("modified_zscore", zscore)
    return scored.where(F.col("modified_zscore") >= min_z).select(*lines.columns, "usual", "modified_zscore")
