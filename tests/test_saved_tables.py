"""Saved summaries, name index and record pages give what the ledger itself gives; exports and reports in full."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.operators import explore, reports, summaries
from ledgerlens.operators.drilldown import DrillScope
from ledgerlens.operators.lost_letters import restored_names, with_restored_names
from ledgerlens.plans import name_index, record_pages
from ledgerlens.schema import LEDGER_SCHEMA
from ledgerlens.sources.tables import read_table

from .rows import assert_same_rows

D = dt.date(2024, 5, 1)


@pytest.fixture(scope="module")
def payments(spark, sf001):
    return read_table(spark, sf001, "ledger_lines")


@pytest.fixture(scope="module")
def saved(spark, payments, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("saved") / "summary")
    summaries.save_summary(payments, path)
    return summaries.read_summary(spark, path)


def test_screens_read_only_the_summary(payments, saved):
    buyer, category = (payments.where(f"{c} is not null").groupBy(c).count().orderBy("count", ascending=False).first()[0] for c in ("buyer", "category"))
    for filters in ({}, {"year": 2024}, {"year": 2023, "buyer": buyer}, {"buyer": buyer, "category": category}, {"vendor": "nobody"}):
        assert_same_rows(summaries.totals(saved, **filters).collect(), explore.totals(explore.filter_payments(payments, **filters)).collect())
        assert_same_rows(summaries.facet_counts(saved, **filters).collect(), explore.facet_counts(payments, **filters).collect())
    for mode, selection, year in (("by_buyer", buyer, None), ("by_buyer", None, 2024), ("by_category", category, 2022), ("by_category", "(empty)", None), ("by_category", None, None)):
        assert_same_rows(summaries.report_totals(saved, mode, selection, year).collect(), reports.report_totals(payments, mode, selection, year).collect())


def test_only_the_smallest_level_is_read(saved):
    files = summaries.answer(saved, {"year": 2024, "buyer": "x"}, "category").inputFiles()
    plan = summaries.answer(saved, {"year": 2024}, "buyer")._jdf.queryExecution().toString()
    assert files and "PartitionFilters: [isnotnull(folder" in plan and "year-buyer" in plan


def test_summary_of_no_lines(spark):
    rows = summaries.summarise(spark.createDataFrame([], LEDGER_SCHEMA)).collect()
    assert [tuple(r) for r in rows] == [("", None, None, None, None, 0, 0, 0.0, 0.0, 0.0)]


def test_name_index_finds_what_the_ledger_has(spark, payments, scratch):
    name_index.save_name_index(payments, f"{scratch}/index")
    for dimension, text in (("vendor", "EHF"), ("buyer", "Ð"), ("category", "ó"), ("vendor", "a b"), ("vendor", ""), ("buyer", "no such name"), ("vendor", "þjónust")):
        got = name_index.search_saved_names(spark, f"{scratch}/index", dimension, text, 30).collect()
        assert got == explore.search_names(payments, dimension, text, 30).collect(), text


def test_deep_pages(spark, payments, scratch):
    record_pages.save_record_pages(payments, f"{scratch}/pages", block=7000)
    for page in (1, 140, 400, 10 ** 6):
        rows, info = record_pages.saved_records_page(spark, f"{scratch}/pages", page, 50)
        expected, other = explore.newest_records_page(payments, page=page, page_size=50)
        assert info == other and [tuple(r) for r in rows.collect()] == [tuple(r) for r in expected.orderBy("position").collect()]
        assert len(rows.inputFiles()) < 20
    record_pages.save_record_pages(payments.limit(0), f"{scratch}/none")
    assert record_pages.saved_records_page(spark, f"{scratch}/none")[0].count() == 0


def test_lost_letters(spark):
    lines = [(D, b, v, None, str(i), "1") for i, (b, v) in enumerate([
        ("Sjóður náms", "Jón"), ("Sj��ur n�ms", "J�n"), ("Sj�ður náms", "Jún"), ("Sjö�ur náms", "J�n"), ("sj��ur n�ms", None)])]
    payments = spark.createDataFrame(lines, LEDGER_SCHEMA)
    names = restored_names(payments)
    assert_same_rows(names.collect(), [
        ("buyer", "Sj��ur n�ms", "Sjóður náms", 1, 1), ("buyer", "Sj�ður náms", "Sjóður náms", 1, 1),
        ("buyer", "Sjö�ur náms", None, 0, 1), ("buyer", "sj��ur n�ms", None, 0, 1), ("vendor", "J�n", None, 2, 2)])
    fixed = with_restored_names(payments, names).orderBy("invoice_no").collect()
    assert [r.buyer for r in fixed] == ["Sjóður náms"] * 3 + ["Sjö�ur náms", "sj��ur n�ms"]


def test_summary_has_a_grand_total(spark):
    lines = [(D, "A", "v", None, "1", "10"), (D, None, "v", "c", "1", "5"), (D, "B", "v", "c", "1", "n/a")]
    payments = spark.createDataFrame(lines, LEDGER_SCHEMA)
    assert_same_rows(reports.dimension_summary(payments, "buyer").collect(), [("A", 10.0, 1), ("B", None, 1), (None, 10.0, 2)])
    assert_same_rows(reports.dimension_summary(payments, "category").collect(), [("(empty)", 10.0, 1), ("c", 5.0, 2), (None, 15.0, 3)])
    assert_same_rows(reports.dimension_summary(payments.limit(0), "buyer").collect(), [(None, 0.0, 0)])
