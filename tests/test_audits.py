"""Spending checks on made-up lines: hand-written results, and plain SQL over a whole ledger."""

from __future__ import annotations

import datetime as dt

import duckdb

from ledgerlens.operators import audits
from ledgerlens.plans import ledger_jobs as jobs
from ledgerlens.plans.context import new_output
from ledgerlens.schema import LEDGER_SCHEMA

from .rows import assert_same_rows

D = dt.date

SPLIT_PURCHASES_SQL = """
WITH i AS (SELECT buyer, vendor, payment_date, invoice_no, sum(CAST(value AS DECIMAL(38, 12))) AS amount FROM lines
           WHERE payment_date IS NOT NULL AND buyer IS NOT NULL AND vendor IS NOT NULL AND regexp_matches(invoice_no, '\\S') GROUP BY ALL),
s AS (SELECT * FROM i WHERE amount > 0 AND amount < 5000000)
SELECT d.buyer, d.vendor, d.payment_date, count(*), CAST(sum(s.amount) AS DOUBLE), CAST(max(s.amount) AS DOUBLE)
FROM (SELECT DISTINCT buyer, vendor, payment_date FROM s) d
JOIN s ON s.buyer = d.buyer AND s.vendor = d.vendor AND s.payment_date BETWEEN d.payment_date - 29 AND d.payment_date
GROUP BY d.buyer, d.vendor, d.payment_date HAVING sum(s.amount) >= 5000000
"""


def test_small_invoices_within_a_period_are_added_up(spark):
    lines = [
        (D(2024, 1, 1), "A", "x", None, "1", "60"), (D(2024, 1, 10), "A", "x", None, "2", "30"), (D(2024, 1, 10), "A", "x", "c", "2", "5"),
        (D(2024, 1, 11), "A", "x", None, "3", "20"), (D(2024, 1, 10), "A", "x", None, "4", "100"), (D(2024, 1, 9), "A", "x", None, "5", "-50"),
        (D(2024, 1, 9), "A", "x", None, " ", "90"), (D(2024, 1, 9), "A", None, None, "6", "90"), (None, "A", "x", None, "7", "90"),
        (D(2024, 1, 9), "A", "y", None, "8", "99"), (D(2024, 1, 9), "A", "x", None, "9", "1e30"), (D(2024, 1, 9), "A", "x", None, "9", "5"),
    ]
    found = audits.split_purchases(spark.createDataFrame(lines, LEDGER_SCHEMA), limit=95, days=10)
    assert [tuple(r) for r in found.collect()] == [("A", "x", D(2024, 1, 10), 2, 95.0, 60.0)]
    assert audits.split_purchases(spark.createDataFrame([], LEDGER_SCHEMA)).count() == 0


def test_months_without_lines(spark):
    days = [D(1917, 5, 1), D(2016, 12, 31), D(2023, 11, 30), D(2023, 11, 1), D(2024, 2, 1), D(2024, 3, 5), None]
    lines = [(d, "A", None, None, None, "n/a") for d in days] + [(D(2024, 4, 2), "B", None, None, None, "1"), (D(2024, 5, 9), None, None, None, None, None)]
    payments = spark.createDataFrame(lines, LEDGER_SCHEMA)
    assert sorted(tuple(r) for r in audits.reporting_gaps(payments).collect()) == [
        ("A", "2023-12", "2024-01", 2, False, 1.0), ("A", "2024-04", "2024-05", 2, True, 1.0), ("B", "2024-05", "2024-05", 1, True, 1.0)]
    assert audits.reporting_gaps(payments.where("payment_date is null")).count() == 0


def test_split_purchases_match_sql(spark, sf001):
    names = jobs._unified_names(spark, sf001, new_output(spark, "names"))
    payments = jobs._with_unified_pairs(spark, sf001, names)
    lines = payments.withColumn("value", audits.amount_of(payments)).toPandas()
    expected = duckdb.sql(SPLIT_PURCHASES_SQL).fetchall()
    assert expected
    assert_same_rows([tuple(r) for r in audits.split_purchases(payments).collect()], expected)


def test_every_finding_counts_for_one_buyer(spark, sf001):
    rows = jobs.audit_buyers_job(spark, sf001).collect()
    assert len({r.buyer for r in rows}) == len(rows)
    assert sum(r.split_findings for r in rows) == jobs.split_purchases_job(spark, sf001).count()
    assert sum(r.anomalies for r in rows) == jobs.flag_anomalies_job(spark, sf001).count()
    assert sum(r.gap_months for r in rows) == sum(r.months for r in jobs.reporting_gaps_job(spark, sf001).collect())
    assert abs(sum(r.double_paid for r in rows) - sum(r.excess for r in jobs.double_payments_job(spark, sf001).collect())) < 1
