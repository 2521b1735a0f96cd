"""Exports, anomaly pages and the four screens on small, made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest
from ledgerlens.operators import anomalies as A
from ledgerlens.operators.drilldown import DrillScope
from ledgerlens.plans import views
from ledgerlens.plans.payment_export import export_payments
from ledgerlens.schema import EXPORT_HEADERS, FLAGGED_COLUMNS, LEDGER_SCHEMA

D = dt.date

LINES = [
    (D(2020, 5, 1), "A", "V1", "Rent", "001", "1000"),
    (D(2021, 5, 1), "A", "V1", "Rent", "002", "2500.5"),
    (D(2021, 5, 1), "A", "V2", None, "003", "-9000"),
    (D(2021, 6, 1), "B", "V1", "Travel", "004", "1.234,56"),
    (None, "B", "V2", "Travel", "005", "400"),
]


@pytest.fixture(scope="module")
def payments(spark):
    return spark.createDataFrame(LINES, LEDGER_SCHEMA)


def test_exported_payments_load_again_without_loss(spark, scratch):
    texts = ["a,b", 'say "hi"', "one\rtwo", "one\ntwo", "one\r\ntwo", "  padded ", "", None, "back\\", '\\"', "#", '"', "\u00fe\u00e6\u00f0i"]
    rows = [(D(2021, 1, 1), t, t, "C", "007", t) for t in texts] * 2 + [(None,) * 6]
    lines = spark.createDataFrame(rows, LEDGER_SCHEMA)
    back = export_payments(lines, f"{scratch}/csv", file_lines=5)
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, rows))
    assert export_payments(lines.where("buyer = 'nobody'"), f"{scratch}/none").count() == 0
    for folder in ("csv", "none"):
        files = glob.glob(f"{scratch}/{folder}/*.csv")
        assert files and all(open(f, encoding="utf-8").readline() == ",".join(EXPORT_HEADERS.values()) + "\n" for f in files)


@pytest.fixture(scope="module")
def flags(spark):
    """Thirty flags: vendors v00 to v29, ever weaker; every third is a decrease."""
    rows = []
    for i in range(30):
        sign = -1.0 if i % 3 == 0 else 1.0
        change = sign * (30 - i) * 1e6
        rows.append((2020 + i % 2, "A" if i < 20 else "b", f"v{i:02d}", "Rent", 1e7 + change, 1e7, change, change / 1e7, abs(change),
                     "decrease" if sign < 0 else "increase", abs(change) / 1e7))
    types = ["int", "string", "string", "string", *["double"] * 5, "string", "double"]
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(FLAGGED_COLUMNS, types)))


def test_second_anomaly_page_and_filters(flags):
    rows, info = A.rank_anomalies(flags, page=2, page_size=25)
    assert [(r["rank"], r.vendor) for r in rows.orderBy("rank").collect()] == [(26 + i, f"v{25 + i}") for i in range(5)]
    assert (info.row_count, info.pages, info.page) == (30, 2, 2)
    rows, info = A.rank_anomalies(flags, year=2021, direction="decrease", dimension="buyer", value="A", page=9)
    assert [(r["rank"], r.vendor) for r in rows.orderBy("rank").collect()] == [(1, "v03"), (2, "v09"), (3, "v15")]
    assert info.page == 1


def test_sorting_ignores_case_and_breaks_ties_by_key(flags):
    down = A.sort_anomalies(flags, "buyer", ascending=False).orderBy("position").collect()
    assert [r.position for r in down] == list(range(1, 31))
    assert [r.vendor for r in down[:3]] == ["v20", "v22", "v24"]
    assert {r.buyer for r in down[:10]} == {"b"}


def test_figures_choices_and_history(spark, flags):
    text = A.format_anomaly_figures(flags.where("vendor = 'v00'")).first()
    assert (text.change_text, text.pct_text, text.score_text) == ("-30.000.000", "-300.0%", "3.00")
    choices = A.anomaly_filter_values(flags, "buyer").collect()
    assert {(r.facet, r.position, r.value) for r in choices} == {("year", 1, "2020"), ("year", 2, "2021"), ("buyer", 1, "A"), ("buyer", 2, "b")}
    yearly = spark.createDataFrame(
        [(2021, "A", "v01", "Rent", 5.0), (2019, "A", "v01", "Rent", None), (2021, "A", "other", "Rent", 1.0)],
        "year int, buyer string, vendor string, category string, actual_real double")
    row = A.anomaly_history(flags.where("vendor = 'v01'"), yearly).first()
    assert [tuple(x) for x in row.history] == [(2019, 0.0), (2021, 5.0)]


def _parts(bundle) -> dict[str, list]:
    found = {}
    for part, payload in views.as_rows(bundle).collect():
        found.setdefault(part, []).append(json.loads(payload))
    return found


def test_screens(payments, flags):
    explorer = _parts(views.explorer_view(payments, buyer="A", page=7, page_size=2))
    assert explorer["totals"] == [{"row_count": 3, "net": -5499.5, "positive": 3500.5, "negative": -9000.0}]
    assert explorer["page_info"] == [{"row_count": 3, "pages": 2, "page": 2}]
    assert [r["invoice_no"] for r in explorer["records"]] == ["001"]
    assert {r["year"] for r in explorer["years"]} == {2020, 2021}

    drill = _parts(views.drilldown_view(payments, DrillScope(parent="vendor", parent_value="V1", child="buyer")))
    assert {(r["year"], r["net"]) for r in drill["yearly"]} == {(2020, 1000.0), (2021, 2500.5)}
    assert drill["page_info"] == [{"row_count": 3, "pages": 1, "page": 1}]

    reports = _parts(views.reports_view(payments, "by_buyer", buyer="A"))
    assert [(r["label"], r["net"]) for r in sorted(reports["totals"], key=lambda r: r["position"])] == [("Rent", 3500.5), ("(empty)", -9000.0)]
    assert {(r["series"], r["year"], r["net"]) for r in reports["trend"]} == {
        ("Rent", 2020, 1000.0), ("Rent", 2021, 2500.5), ("(empty)", 2020, 0.0), ("(empty)", 2021, -9000.0)}

    yearly = flags.selectExpr("year", "buyer", "vendor", "category", "actual_real")
    anomalies = _parts(views.anomalies_view(flags, yearly, direction="decrease", page_size=25))
    assert len(anomalies["page"]) == len(anomalies["history"]) == 10
    assert anomalies["page_info"] == [{"row_count": 10, "pages": 1, "page": 1}]
