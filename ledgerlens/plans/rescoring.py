"""Anomaly tables that follow a refresh without a rebuild.

Beside the yearly and flagged tables, the net amount of every series and month is kept. When
months of the payments table change, only their lines are read and summed again. Where a sum
differs, the series is touched: its yearly totals come from the stored sums, and only touched
series are scored anew, whole, since a new year moves the median of all. The rows of other
series are copied. All three tables change together: the version of the monthly sums names the
folders of the other two.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import amount_of
from ..operators.anomalies import DEFAULT_THRESHOLDS, Thresholds, flag_anomalies, score_series
from ..schema import FLAGGED_COLUMNS, SERIES_KEYS, YEARLY_COLUMNS
from .context import stored
from .month_store import MonthStore, Version

_KEYS = list(SERIES_KEYS)
_SUMS = T.StructType([*[T.StructField(k, T.StringType()) for k in _KEYS], T.StructField("total", T.DoubleType())])


def series_months(payments: DataFrame) -> DataFrame:
    """Net amount per series and calendar month over dated lines with all three keys; null if no amount can be read."""
    keyed = payments.where(F.col("payment_date").isNotNull()).dropna(subset=_KEYS)
    return keyed.groupBy(*_KEYS, F.date_format("payment_date", "yyyy-MM").alias("month")).agg(F.sum(amount_of(payments)).alias("total"))


def _yearly(sums: DataFrame) -> DataFrame:
    year = F.substring("month", 1, 4).cast("int").alias("year")
    return sums.groupBy(year, *_KEYS).agg(F.sum("total").alias("actual_real")).select(*YEARLY_COLUMNS)


class StoredAnomalies:
    """The yearly and flagged tables under `path`, with the sums they come from."""

    def __init__(self, spark: SparkSession, path: str, thresholds: Thresholds = DEFAULT_THRESHOLDS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.thresholds = thresholds
        self.sums = MonthStore(spark, f"{self.path}/sums", _SUMS)

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.sums.version().note[name])

    def yearly(self) -> DataFrame:
        return self._table("yearly")

    def flagged(self) -> DataFrame:
        return self._table("flagged")

    def rebuild(self, payments: DataFrame) -> None:
        """All tables from all payment lines."""
        sums = self.sums.stage(series_months(payments), None, None)
        newest = self.sums.version()
        sums.number = newest.number + 1 if newest else 0
        yearly = self._written(_yearly(self.sums.read(sums)), "yearly")
        self._publish(sums, yearly, self._scored(self.spark.read.parquet(yearly)))

    def refresh(self, lines: DataFrame, months: list[str]) -> int:
        """Brings the tables up to date, given all lines now dated in the changed `months`; returns how many series were touched."""
        before = self.sums.version()
        sums = self.sums.stage(series_months(lines), months, before)
        old, new = (self.sums.read(v, months).withColumnRenamed("total", name) for v, name in ((before, "old"), (sums, "new")))
        differs = old.withColumn("had", F.lit(True)).join(new.withColumn("has", F.lit(True)), [*_KEYS, "month"], "full").where(
            "had is null or has is null or not (old <=> new)")
        touched = stored(differs.select(*_KEYS).distinct(), "touched-series")
        fresh = stored(_yearly(self.sums.read(sums).join(touched, _KEYS, "left_semi")), "touched-years")
        kept = lambda name: self.spark.read.parquet(before.note[name]).join(touched, _KEYS, "left_anti")
        yearly = self._written(kept("yearly").select(*YEARLY_COLUMNS).union(fresh), "yearly")
        self._publish(sums, yearly, kept("flagged").select(*FLAGGED_COLUMNS).union(self._scored(fresh)))
        return touched.count()

    def _scored(self, yearly: DataFrame) -> DataFrame:
        return flag_anomalies(score_series(yearly), self.thresholds)

    def _written(self, rows: DataFrame, name: str) -> str:
        path = f"{self.path}/{name}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return path

    def _publish(self, sums: Version, yearly: str, flagged: DataFrame) -> None:
        self.sums.publish(sums, {"yearly": yearly, "flagged": self._written(flagged, "flagged")})
