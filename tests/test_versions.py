"""Published versions and rescoring after a refresh, against replays and full rebuilds."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.anomalies import Thresholds, detect_anomalies, series_years
from ledgerlens.plans.load_jobs import publish_ledger_versions_job, refresh_and_rescore_job
from ledgerlens.plans.rescoring import StoredAnomalies
from ledgerlens.plans.versions import VersionedLedger
from ledgerlens.schema import LEDGER_COLUMNS, LEDGER_SCHEMA

from .rows import assert_same_rows


def lines(df):
    return collections.Counter(map(tuple, df.select(*LEDGER_COLUMNS).collect()))


def test_an_empty_ledger_has_versions(spark, scratch):
    versions = VersionedLedger(spark, f"{scratch}/payments")
    versions.initialise(spark.createDataFrame([], LEDGER_SCHEMA))
    assert versions.table().count() == 0 and versions.changes().count() == 0


def test_rescoring_equals_a_rebuild(spark, scratch):
    loose = Thresholds(min_years=3, min_pct=0.1, min_z=0.5, min_prior=1, min_change=1)
    draw = random.Random(1)
    rows = [(f"{draw.randint(2018, 2023)}-{draw.randint(1, 12):02d}-05", f"b{i % 3}", f"v{draw.randint(1, 4)}", f"c{draw.randint(1, 2)}", str(i),
             str(draw.randint(100, 999))) for i in range(600)]
    ledger = spark.createDataFrame(rows, "payment_date string, buyer string, vendor string, category string, invoice_no string, amount string").withColumn(
        "payment_date", F.to_date("payment_date"))
    month = F.date_format("payment_date", "yyyy-MM")
    tables = StoredAnomalies(spark, f"{scratch}/anomalies", loose)
    tables.rebuild(ledger)
    # One series changes in a month, one leaves it, one is new; another month's lines all go.
    changed = ledger.withColumn("amount", F.when((month == "2021-04") & (F.col("buyer") == "b0"), "9999").otherwise(F.col("amount")))
    new = spark.createDataFrame([("new", "v", "c", "1", "50")], "buyer string, vendor string, category string, invoice_no string, amount string")
    changed = changed.where(~((month == "2021-04") & (F.col("buyer") == "b1")) & (month != "2019-02")).unionByName(
        new.withColumn("payment_date", F.lit("2021-04-09").cast("date")))
    touched = tables.refresh(changed.where(month.isin("2021-04", "2019-02")), ["2021-04", "2019-02"])
    series = ledger.select("buyer", "vendor", "category").distinct().count()
    assert 0 < touched < series and tables.flagged().count() > 0
    assert_same_rows(tables.yearly().collect(), series_years(changed).collect())
    assert_same_rows(tables.flagged().collect(), detect_anomalies(changed, loose).collect())
