"""Anomaly gates and NULL handling on small, hand-made ledgers."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.operators import anomalies as A
from ledgerlens.operators import drilldown as D
from ledgerlens.operators import explore as E
from ledgerlens.operators import reports as R
from ledgerlens.schema import LEDGER_SCHEMA

M = 1_000_000

# Yearly totals for 2018-2022 in millions, one payment per year (made-up series).
CASES = {
    "spike": [10, 11, 12, 13, 40],
    "drop": [50, 52, 53, 55, 10],
    "negative": [-10, -11, -12, -13, -40],
    "zero_prior": [10, 11, 12, 0, 40],
    "zero_mad": [10, 10, 10, 10, 40],
    "small_base": [1, 1.1, 1.2, 1.3, 40],
    "small_change": [2, 2.2, 2.4, 2.6, 6],
    "small_pct": [100, 101, 103, 104, 120],
    "volatile": [10, 30, 10, 30, 10],
}


def _line(day, buyer, vendor, category, invoice, amount):
    return (day, buyer, vendor, category, invoice, amount)


@pytest.fixture(scope="module")
def series_ledger(spark):
    rows = []
    for name, totals in CASES.items():
        for year, total in zip(range(2018, 2023), totals):
            rows.append(_line(dt.date(year, 6, 1), "Agency", name, "Rent", "1", str(total * M)))
    for year, total in zip((2015, 2016, 2017, 2018, 2022), [10, 11, 12, 13, 40]):
        rows.append(_line(dt.date(year, 6, 1), "Agency", "gap", "Rent", "1", str(total * M)))
    for year, total in zip((2020, 2021, 2022), [10, 11, 40]):
        rows.append(_line(dt.date(year, 6, 1), "Agency", "short", "Rent", "1", str(total * M)))
    for year, total in zip(range(2018, 2023), [10, 11, 12, 13, 40]):
        rows.append(_line(dt.date(year, 6, 1), "Agency", "null_key", None, "1", str(total * M)))
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def test_flags_follow_every_gate(series_ledger):
    flagged = {(r.vendor, r.year): r for r in A.detect_anomalies(series_ledger).collect()}
    assert set(flagged) == {("spike", 2022), ("drop", 2022), ("gap", 2022), ("negative", 2022), ("zero_prior", 2021)}
    assert flagged[("spike", 2022)].direction == "increase"
    assert flagged[("drop", 2022)].direction == "decrease"
    assert flagged[("gap", 2022)].prior_real == 13 * M
    assert flagged[("spike", 2022)].yoy_real_pct == pytest.approx(27 / 13)


def test_scores_and_null_keys(series_ledger):
    yearly = A.series_years(series_ledger)
    assert yearly.count() == 53
    scored = {(r.vendor, r.year): r for r in A.score_series(yearly).collect()}
    assert scored[("spike", 2022)].modified_zscore == pytest.approx(160.3801, rel=1e-5)
    assert scored[("zero_mad", 2022)].modified_zscore is None
    assert scored[("zero_prior", 2022)].yoy_real_pct is None
    assert scored[("zero_prior", 2022)].anomaly_score == 40 * M
    assert scored[("volatile", 2022)].modified_zscore == pytest.approx(-0.6745)
    assert not any(v == "null_key" for v, _ in scored)


def test_length_gate_acts_when_z_is_lowered(series_ledger):
    low = A.Thresholds(min_z=0.5)
    flagged = {(r.vendor, r.year) for r in A.flag_anomalies(A.score_series(A.series_years(series_ledger)), low).collect()}
    assert ("short", 2022) not in flagged


# The small ledger: NULLs, signs, a decimal-comma amount and a repeated line (made-up rows).
SMALL = [
    (dt.date(2020, 12, 31), "A", "V1", "Rent", "001", "1000"),
    (dt.date(2021, 1, 1), "A", "V1", "Rent", "002", "2500"),
    (dt.date(2021, 1, 1), "A", "V1", "Rent", "002", "2500"),
    (dt.date(2021, 3, 15), "A", "V2", None, "003", "-9000"),
    (dt.date(2021, 3, 15), "B", "V1", "Travel", "004", "1.234,56"),
    (None, "B", "V2", "Travel", "005", "400"),
    (dt.date(2022, 2, 28), None, "V2", "Rent", "006", "600"),
    (dt.date(2022, 2, 28), "B", None, "Rent", None, "0"),
]


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(SMALL, LEDGER_SCHEMA)


def test_totals_keep_every_line(small):
    row = E.totals(small).first()
    assert (row.row_count, row.net, row.positive, row.negative) == (8, -2000, 7000, -9000)


def test_facets_ignore_their_own_filter(small):
    got = {(r.facet, r.value): r.row_count for r in E.facet_counts(small, year=2021, buyer="A").collect()}
    assert got == {("buyer", "A"): 3, ("buyer", "B"): 1, ("vendor", "V1"): 2, ("vendor", "V2"): 1, ("category", "Rent"): 2}


def test_drill_and_reports(small):
    scope = D.DrillScope(parent="buyer", parent_value="A", child="vendor")
    assert {(r.year, r.net) for r in D.drill_yearly_totals(small, scope).collect()} == {(2020, 1000), (2021, -4000)}
    breakdown = [(r.child_value, r.total, r.line_count) for r in D.drill_breakdown(small, scope).orderBy("position").collect()]
    assert breakdown == [("V2", -9000, 1), ("V1", 6000, 3)]
    totals = [(r.label, r.net, r.row_count) for r in R.report_totals(small, "by_buyer").orderBy("position").collect()]
    assert totals == [("Rent", 6600, 5), ("Travel", 400, 2), ("(empty)", -9000, 1)]
    by_cat = [(r.label, r.net, r.row_count) for r in R.report_totals(small, "by_category", "Rent").orderBy("position").collect()]
    assert by_cat == [("A", 6000, 3), ("B", 0, 1), (None, 600, 1)] or by_cat == [("A", 6000, 3), (None, 600, 1), ("B", 0, 1)]


def test_dense_trend_fills_zeros(small):
    series = R.yearly_series(small, "by_buyer")
    cells = {(r.series, r.year): r.net for r in R.dense_trend_matrix(series).collect()}
    assert cells[("Rent", 2021)] == 5000 and cells[("Travel", 2020)] == 0 and cells[("(empty)", 2021)] == -9000
    assert len(cells) == 9


def test_yearly_table_keeps_unreadable_sums_null(small):
    rows = {(r.year, r.buyer, r.vendor, r.category): r.actual_real for r in A.series_years(small).collect()}
    assert rows == {(2020, "A", "V1", "Rent"): 1000, (2021, "A", "V1", "Rent"): 5000, (2021, "B", "V1", "Travel"): None}


def test_deep_pages_number_the_whole_order(spark):
    from ledgerlens.operators import common

    df = spark.range(0, 5000).selectExpr("id % 97 AS k", "id")
    order = [df.k.desc(), df.id.asc()]
    numbered = common.with_positions(df, order).collect()
    expected = sorted(((r.k, r.id) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [(r.k, r.id) for r in sorted(numbered, key=lambda r: r.position)] == expected
    assert sorted(r.position for r in numbered) == list(range(1, 5001))


def test_positions_hold_when_rows_have_columns_outside_the_order(spark):
    from pyspark.sql import functions as F

    from ledgerlens.operators import common

    df = spark.range(0, 300000, 1, 7).select(F.xxhash64("id").alias("k"), F.rand().alias("other"), "id")
    numbered = common.with_positions(df, [F.col("k").asc()])
    total = numbered.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(total) == (300000, 1, 300000)
    pairs = numbered.select("position", "k").orderBy("position").toPandas()
    assert pairs.k.is_monotonic_increasing
