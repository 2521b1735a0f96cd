"""Ready-to-run jobs over a folder of ledger tables.

Each job takes a session and the folder holding `<table>.parquet`, reads what it
needs and returns its result as a DataFrame. Parameters that pick a buyer, vendor or
category default to the busiest value in the data, so a job exercises a real scope
at any scale. Jobs that write take their output folder from the session's shared
checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import repair_names, unrepaired_names
from ..operators import anomalies as A
from ..operators import drilldown as D
from ..operators import explore as E
from ..operators import reports as R
from ..operators import audits, forecasts, review, similar_names, summaries, suppliers
from ..sources.tables import read_table
from .anomaly_tables import build_anomalies, export_anomalies, export_drill_records
from .context import busiest, ledger, new_output, stored
from .name_index import save_name_index, search_saved_names
from .payment_export import export_payments
from .record_pages import save_record_pages, saved_records_page
from .windows import latest_payment_date

# Year used by jobs that demonstrate a year filter.
DEMO_YEAR = 2024


def _flags(spark: SparkSession, folder: str) -> DataFrame:
    return A.detect_anomalies(ledger(spark, folder))


def _yearly(spark: SparkSession, folder: str) -> DataFrame:
    return A.series_years(ledger(spark, folder))


# -- anomalies ---------------------------------------------------------------------


def series_years_job(spark: SparkSession, folder: str) -> DataFrame:
    return _yearly(spark, folder)


def year_over_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return A.year_over_year(_yearly(spark, folder))


def series_statistics_job(spark: SparkSession, folder: str) -> DataFrame:
    return A.series_statistics(_yearly(spark, folder))


def score_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return A.score_series(_yearly(spark, folder))


def flag_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    return _flags(spark, folder)


def anomaly_explanation_job(spark: SparkSession, folder: str) -> DataFrame:
    """The invoice lines behind every flagged change."""
    return review.explain_anomalies(ledger(spark, folder), _flags(spark, folder))


def year_to_date_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """The running year of every series against the same part of the year before."""
    return review.year_to_date_changes(ledger(spark, folder))


def build_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_output(spark, "anomaly-tables")
    tables = build_anomalies(ledger(spark, folder), f"{out}/yearly", f"{out}/flagged")
    return tables.flagged


def rank_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = A.rank_anomalies(_flags(spark, folder), page=1, page_size=100)
    return rows


def anomaly_history_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_output(spark, "anomaly-tables")
    tables = build_anomalies(ledger(spark, folder), f"{out}/yearly", f"{out}/flagged")
    return A.anomaly_history(tables.flagged, tables.yearly)


def anomaly_summary_by_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return A.anomaly_summary(_flags(spark, folder))


def export_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    return export_anomalies(_flags(spark, folder), new_output(spark, "anomalies-csv"))


def sort_anomalies_job(spark: SparkSession, folder: str) -> DataFrame:
    return A.sort_anomalies(_flags(spark, folder), "vendor", ascending=True)


def anomaly_filter_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return A.anomaly_filter_values(_flags(spark, folder), "category")


def format_anomaly_figures_job(spark: SparkSession, folder: str) -> DataFrame:
    return A.format_anomaly_figures(_flags(spark, folder))


# -- explorer ----------------------------------------------------------------------


def _explorer_filters(payments: DataFrame) -> dict:
    return {"year": DEMO_YEAR, "buyer": busiest(payments, "buyer")}


def filter_payments_job(spark: SparkSession, folder: str) -> DataFrame:
    payments = ledger(spark, folder)
    return E.filter_payments(payments, **_explorer_filters(payments))


def export_payments_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ledger, written as text files and read back from them."""
    return export_payments(ledger(spark, folder), new_output(spark, "payments-csv"))


def explorer_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    payments = ledger(spark, folder)
    return E.totals(E.filter_payments(payments, **_explorer_filters(payments)))


def facet_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    payments = ledger(spark, folder)
    return E.facet_counts(payments, **_explorer_filters(payments), category=busiest(payments, "category"))


def available_years_job(spark: SparkSession, folder: str) -> DataFrame:
    return E.available_years(ledger(spark, folder))


def dimension_values_job(spark: SparkSession, folder: str) -> DataFrame:
    return E.dimension_values(ledger(spark, folder), "vendor", 1500)


def newest_records_page_job(spark: SparkSession, folder: str) -> DataFrame:
    payments = ledger(spark, folder)
    rows, _ = E.newest_records_page(payments, buyer=busiest(payments, "buyer"), page=2, page_size=50)
    return rows


def page_info_job(spark: SparkSession, folder: str) -> DataFrame:
    payments = ledger(spark, folder)
    return E.page_info(payments, buyer=busiest(payments, "buyer"), page=3, page_size=50)


def search_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return E.search_names(ledger(spark, folder), "vendor", "ehf", 50)


def search_saved_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """The same search through a saved index of all names, built here first."""
    out = new_output(spark, "name-index")
    save_name_index(ledger(spark, folder), out)
    return search_saved_names(spark, out, "vendor", "ehf", 50)


def deep_records_page_job(spark: SparkSession, folder: str) -> DataFrame:
    """A page from the middle of the whole ledger, newest first, out of a copy sorted here once."""
    out = new_output(spark, "record-pages")
    save_record_pages(ledger(spark, folder), out)
    _, info = saved_records_page(spark, out, page=1, page_size=50)
    return saved_records_page(spark, out, page=max(info.pages // 2, 1), page_size=50)[0]


def spending_summaries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Totals at all grouping levels, saved once; the screens' figures are answered from them and written beside them."""
    payments, out = ledger(spark, folder), new_output(spark, "spending-summaries")
    summaries.save_summary(payments, f"{out}/summary")
    saved = summaries.read_summary(spark, f"{out}/summary")
    buyer = saved.where("folder = 'buyer' and buyer is not null").orderBy(F.desc("row_count"), "buyer").select("buyer").first()
    buyer = buyer and buyer.buyer
    summaries.totals(saved, DEMO_YEAR, buyer).write.parquet(f"{out}/totals")
    summaries.facet_counts(saved, DEMO_YEAR, buyer).write.parquet(f"{out}/facet-counts")
    summaries.report_totals(saved, "by_buyer", buyer).write.parquet(f"{out}/report-totals")
    return saved.drop("folder")


def facet_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    counts = E.facet_counts(ledger(spark, folder))
    return E.facet_labels(counts, read_table(spark, folder, "name_fixes"))


def repair_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return repair_names(ledger(spark, folder), read_table(spark, folder, "name_fixes"))


def unrepaired_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return unrepaired_names(ledger(spark, folder), read_table(spark, folder, "name_fixes"))


def amount_parse_failures_job(spark: SparkSession, folder: str) -> DataFrame:
    from ..functions import amount_value

    payments = ledger(spark, folder)
    bad = payments.where(F.col("amount").isNotNull() & amount_value(F.col("amount")).isNull())
    return bad.groupBy(F.col("amount").alias("amount_text")).agg(F.count(F.lit(1)).alias("line_count"))


# -- drill-down --------------------------------------------------------------------


def _drill_scope(payments: DataFrame, with_year: bool = True) -> D.DrillScope:
    return D.DrillScope(
        parent="buyer", parent_value=busiest(payments, "buyer"), child="vendor",
        year=DEMO_YEAR if with_year else None,
    )


def drill_records_job(spark: SparkSession, folder: str) -> DataFrame:
    payments = ledger(spark, folder)
    return D.drill_records(payments, _drill_scope(payments))


def drill_yearly_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    payments = ledger(spark, folder)
    return D.drill_yearly_totals(payments, _drill_scope(payments))


def drill_breakdown_job(spark: SparkSession, folder: str) -> DataFrame:
    payments = ledger(spark, folder)
    return D.drill_breakdown(payments, _drill_scope(payments, with_year=False))


def drill_records_page_job(spark: SparkSession, folder: str) -> DataFrame:
    payments = ledger(spark, folder)
    rows, _ = D.drill_records_page(payments, _drill_scope(payments, with_year=False), page=2, page_size=100)
    return rows


def export_drill_records_job(spark: SparkSession, folder: str) -> DataFrame:
    payments = ledger(spark, folder)
    scope = D.DrillScope(parent="vendor", parent_value=busiest(payments, "vendor"), child="category")
    return export_drill_records(payments, scope, new_output(spark, "drill-csv"))


def breakdown_all_parents_job(spark: SparkSession, folder: str) -> DataFrame:
    return D.breakdown_all_parents(ledger(spark, folder), parent="buyer", child="vendor")


def yearly_totals_all_parents_job(spark: SparkSession, folder: str) -> DataFrame:
    return D.yearly_totals_all_parents(ledger(spark, folder), parent="buyer")


# -- reports -----------------------------------------------------------------------


def dimension_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.dimension_summary(ledger(spark, folder), "category")


def report_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    payments = ledger(spark, folder)
    return R.report_totals(payments, "by_buyer", busiest(payments, "buyer"))


def report_grand_total_job(spark: SparkSession, folder: str) -> DataFrame:
    payments = ledger(spark, folder)
    return R.report_grand_total(payments, "by_buyer", busiest(payments, "buyer"))


def yearly_series_job(spark: SparkSession, folder: str) -> DataFrame:
    payments = ledger(spark, folder)
    return R.yearly_series(payments, "by_category", category=busiest(payments, "category"))


def top_series_job(spark: SparkSession, folder: str) -> DataFrame:
    payments = ledger(spark, folder)
    return R.top_series(R.yearly_series(payments, "by_category", category=busiest(payments, "category")))


def dense_trend_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    payments = ledger(spark, folder)
    return R.dense_trend_matrix(R.yearly_series(payments, "by_category", category=busiest(payments, "category")))


# -- suppliers ---------------------------------------------------------------------


def _unified_names(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Unified names, written once and read back, as several joins use them."""
    suppliers.unify_names(ledger(spark, folder), read_table(spark, folder, "name_fixes")).write.parquet(f"{out}/names")
    return spark.read.parquet(f"{out}/names")


def unify_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every name with its unified one; the payments table with unified names is written beside it."""
    out = new_output(spark, "unified")
    names = _unified_names(spark, folder, out)
    suppliers.with_unified_names(ledger(spark, folder), names).write.parquet(f"{out}/payments")
    return names


def vendor_concentration_job(spark: SparkSession, folder: str) -> DataFrame:
    names = _unified_names(spark, folder, new_output(spark, "vendor-concentration"))
    return suppliers.vendor_concentration(suppliers.with_unified_names(ledger(spark, folder), names, ("buyer", "vendor")))


def double_payments_job(spark: SparkSession, folder: str) -> DataFrame:
    names = _unified_names(spark, folder, new_output(spark, "double-payments"))
    return suppliers.double_payments(suppliers.with_unified_names(ledger(spark, folder), names, ("buyer", "vendor")))


def similar_vendors_job(spark: SparkSession, folder: str) -> DataFrame:
    names = _unified_names(spark, folder, new_output(spark, "similar-vendors"))
    return similar_names.similar_vendors(suppliers.with_unified_names(ledger(spark, folder), names, ("buyer", "vendor")), names)


# -- audits ------------------------------------------------------------------------


def _with_unified_pairs(spark: SparkSession, folder: str, names: DataFrame) -> DataFrame:
    return suppliers.with_unified_names(ledger(spark, folder), names, ("buyer", "vendor"))


def split_purchases_job(spark: SparkSession, folder: str) -> DataFrame:
    names = _unified_names(spark, folder, new_output(spark, "split-purchases"))
    return audits.split_purchases(_with_unified_pairs(spark, folder, names))


def reporting_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    names = _unified_names(spark, folder, new_output(spark, "reporting-gaps"))
    return audits.reporting_gaps(suppliers.with_unified_names(ledger(spark, folder), names, ("buyer",)))


def audit_buyers_job(spark: SparkSession, folder: str) -> DataFrame:
    """All spending checks summed up per buyer; each check's findings are written as a table of their own.

    Anomalies are flagged under the stored names and then counted under the unified ones.
    """
    names = _unified_names(spark, folder, new_output(spark, "audit"))
    payments = stored(_with_unified_pairs(spark, folder, names), "audit-payments")
    flags = suppliers.with_unified_names(_flags(spark, folder), names, ("buyer",))
    return audits.findings_by_buyer(
        stored(suppliers.double_payments(payments), "audit-double-payments"), stored(audits.split_purchases(payments), "audit-split-purchases"),
        stored(flags, "audit-anomalies"), stored(audits.reporting_gaps(payments), "audit-reporting-gaps"))


def year_end_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each buyer's forecast as of the newest date; the errors on the three years before are written beside it."""
    out = new_output(spark, "forecast")
    payments = suppliers.with_unified_names(ledger(spark, folder), _unified_names(spark, folder, out), ("buyer",))
    as_of = latest_payment_date(ledger(spark, folder)).first()["latest"] or dt.date.today()
    to_date = stored(forecasts.spending_to_date(payments, as_of, forecasts.LEARNED_YEARS + 4), "spending-to-date")
    forecasts.past_errors(to_date, as_of).write.parquet(f"{out}/past_errors")
    return forecasts.year_end_forecast(to_date, as_of)


# -- screens -----------------------------------------------------------------------


def explorer_view_job(spark: SparkSession, folder: str) -> DataFrame:
    from .views import as_rows, explorer_view

    payments = ledger(spark, folder)
    fixes = read_table(spark, folder, "name_fixes")
    return as_rows(explorer_view(payments, fixes, **_explorer_filters(payments)))


def drilldown_view_job(spark: SparkSession, folder: str) -> DataFrame:
    from .views import as_rows, drilldown_view

    payments = ledger(spark, folder)
    return as_rows(drilldown_view(payments, _drill_scope(payments)))


def reports_view_job(spark: SparkSession, folder: str) -> DataFrame:
    from .views import as_rows, reports_view

    payments = ledger(spark, folder)
    return as_rows(reports_view(payments, "by_buyer", buyer=busiest(payments, "buyer")))


def anomalies_view_job(spark: SparkSession, folder: str) -> DataFrame:
    from .views import anomalies_view, as_rows

    out = new_output(spark, "anomaly-tables")
    tables = build_anomalies(ledger(spark, folder), f"{out}/yearly", f"{out}/flagged")
    return as_rows(anomalies_view(tables.flagged, tables.yearly))
