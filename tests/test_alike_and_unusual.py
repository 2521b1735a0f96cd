"""Alike vendors, payment alerts and names of source ids, on made-up lines."""

from __future__ import annotations

import datetime as dt
import random

from ledgerlens.operators.similar_names import similar_names, similar_vendors
from ledgerlens.operators.usual_payments import usual_payments
from ledgerlens.plans.source_ids import source_id_names
from ledgerlens.schema import LEDGER_SCHEMA
from ledgerlens.streaming.payment_alerts import PaymentAlerts
from ledgerlens.streaming.refresh_stream import REFRESH_LINE_SCHEMA

D = dt.date(2024, 5, 1)
NOW = dt.datetime(2024, 5, 2)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_alike_names_equal_a_comparison_of_all(spark):
    rng = random.Random(5)
    names = sorted({"".join(rng.choice("abð1") for _ in range(rng.randrange(7))) for _ in range(250)})
    digits = lambda name: "".join(c for c in name if c == "1")
    for most in (1, 2):
        expected = {(a, b, _edits(a, b)) for a in names for b in names if a < b and digits(a) == digits(b) and _edits(a, b) <= most}
        found = [tuple(r) for r in similar_names(spark.createDataFrame([(n,) for n in names], "name string"), most).collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_alerts_come_once_also_after_a_stop(spark, scratch):
    history = [(D, "A", "x", None, "1", a) for a in ("10", "12", "14", "16", "-900", "n/a")] + [(D, "A", "y", None, "1", "5")] * 9
    usual = usual_payments(spark.createDataFrame(history, LEDGER_SCHEMA))
    assert [tuple(r) for r in usual.collect()] == [("A", "x", 13.0, 2.0)]

    def land(*amounts):
        rows = [(1, D, D, NOW, None, "A", vendor, "c", "7", a) for vendor, a in amounts]
        spark.createDataFrame(rows, REFRESH_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")

    def run():
        found = PaymentAlerts(spark, f"{scratch}/landing", usual, f"{scratch}/alerts", f"{scratch}/checkpoint").run_available()
        return sorted((r.amount, r.usual, round(r.modified_zscore, 2)) for r in found.collect())

    land(("x", "100"), ("x", "100"), ("x", "23"), ("y", "999"), ("x", None))
    first = [(100.0, 13.0, 29.34)] * 2
    assert run() == first
    assert run() == first
    land(("x", "24"), ("x", "15"))
    assert run() == [(24.0, 13.0, 3.71), *first]


def test_ids_take_the_most_frequent_name(spark):
    head = "Dags.greiðslu,Kaupandi,Birgi,Tegund,Númer reiknings,Upphæð línu\n"
    line = "2024-05-01,{},{},C,1,5\n"
    body = lambda *pairs: bytearray((head + "".join(line.format(*p) for p in pairs)).encode())
    files = spark.createDataFrame(
        [("a.csv", "text/csv", 1, body(("A", "x"), ("B", "x"))), ("b.csv", "text/csv", 2, body(("B", "x"))), ("c.csv", "text/csv", None, body(("Z", "z")))],
        "file_path string, content_type string, request_id long, content binary")
    requests = spark.createDataFrame([(1, 7, None, None), (2, 7, 8, None), (3, None, None, 9)], "request_id long, org_id long, vendor_id long, type_id long")
    assert sorted(tuple(r) for r in source_id_names(requests, files).collect()) == [
        ("buyer", 7, "B", 2, 3), ("category", 9, None, 0, 0), ("vendor", 8, "x", 1, 1)]
