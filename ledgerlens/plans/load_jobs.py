"""Ready-to-run ingest, planning and refresh jobs over a folder of ledger tables.

Like `ledger_jobs`, each takes a session and the folder holding `<table>.parquet`.
Outputs go to a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions import amount_of
from ..operators import anomalies as A
from ..sources import landing
from ..sources.tables import read_table
from . import ingest, refresh, update, windows
from .anomaly_tables import build_anomalies
from .context import ledger, new_output
from .rescoring import StoredAnomalies
from .source_ids import source_id_names
from .versions import VersionedLedger

# Default end of the planning and search ranges.
PLAN_TO = dt.date(2027, 1, 9)
SEARCH_FROM = dt.date(2017, 1, 1)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_files")


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    """Facts of every landed file, written once to a fresh folder and read back."""
    path = f"{new_output(spark, 'file-facts')}/facts"
    landing.examine_files(_files(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


# -- files ---------------------------------------------------------------------------


def profile_export_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return landing.profile_files(_files(spark, folder))


def expand_archives_job(spark: SparkSession, folder: str) -> DataFrame:
    return landing.archive_contents(_files(spark, folder))


def triage_export_files_job(spark: SparkSession, folder: str) -> DataFrame:
    return landing.triage_files(landing.examine_files(_files(spark, folder)))


def normalize_export_headers_job(spark: SparkSession, folder: str) -> DataFrame:
    return landing.file_headers(landing.examine_files(_files(spark, folder)))


def parse_delimited_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    return landing.parsed_lines(landing.examine_files(_files(spark, folder)), ingest.DELIMITED)


def parse_json_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    return landing.parsed_lines(landing.examine_files(_files(spark, folder)), ingest.JSON)


def parse_workbook_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    return landing.parsed_lines(landing.examine_files(_files(spark, folder)), ingest.WORKBOOK)


def quarantine_bad_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return landing.rejected_rows(landing.examine_files(_files(spark, folder)))


def ingest_file_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return landing.file_report(landing.examine_files(_files(spark, folder)))


def write_month_partitions_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_output(spark, "payments-from-exports")
    return ingest.write_month_partitions(landing.parsed_lines(_facts(spark, folder)), f"{out}/payments")


def ingest_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_output(spark, "ingest")
    result = ingest.ingest_exports(_files(spark, folder), f"{out}/payments", f"{out}/work")
    return result.report


def rebuild_from_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_output(spark, "rebuild")
    result = ingest.ingest_exports(_files(spark, folder), f"{out}/payments", f"{out}/work")
    payments = spark.read.parquet(result.payments_path)
    return build_anomalies(payments, f"{out}/yearly", f"{out}/flagged").flagged


def update_from_exports_job(spark: SparkSession, folder: str) -> DataFrame:
    """The payments table after loading all landed files into it; its anomaly tables are rebuilt beside it."""
    out = new_output(spark, "update")
    payments = ledger(spark, folder)
    refresh.LedgerRefresher(spark, f"{out}/payments", f"{out}/state").initialise(payments.withColumn("amount", amount_of(payments)))
    requests = read_table(spark, folder, "load_requests")
    table = update.update_from_exports(requests, _files(spark, folder), f"{out}/payments", f"{out}/work").table
    build_anomalies(table, f"{out}/yearly", f"{out}/flagged")
    return table


# -- planning ------------------------------------------------------------------------


def month_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Month windows of all valid requests; those that end before they start are written beside them."""
    requests = read_table(spark, folder, "load_requests")
    windows.invalid_requests(requests).write.parquet(f"{new_output(spark, 'month-windows')}/invalid_requests")
    return windows.month_windows(requests)


def pending_windows_job(spark: SparkSession, folder: str) -> DataFrame:
    return windows.pending_windows(read_table(spark, folder, "load_requests"), _files(spark, folder))


def source_id_names_job(spark: SparkSession, folder: str) -> DataFrame:
    return source_id_names(read_table(spark, folder, "load_requests"), _files(spark, folder))


def earliest_period_job(spark: SparkSession, folder: str) -> DataFrame:
    return windows.earliest_period(ledger(spark, folder), SEARCH_FROM, PLAN_TO)


def latest_payment_date_job(spark: SparkSession, folder: str) -> DataFrame:
    return windows.latest_payment_date(ledger(spark, folder))


def plan_refresh_range_job(spark: SparkSession, folder: str) -> DataFrame:
    return windows.plan_refresh_range(ledger(spark, folder), PLAN_TO, SEARCH_FROM)


# -- refresh -------------------------------------------------------------------------


def _batches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "refresh_lines")


def refresh_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_output(spark, "refresh")
    refresher = refresh.LedgerRefresher(spark, f"{out}/payments", f"{out}/state")
    refresher.initialise(ledger(spark, folder))
    return refresher.apply(_batches(spark, folder)).table


def refresh_month_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Lines removed and added per month by applying all refresh batches, which writes the refreshed table."""
    out = new_output(spark, "refresh")
    refresher = refresh.LedgerRefresher(spark, f"{out}/payments", f"{out}/state")
    refresher.initialise(ledger(spark, folder))
    return refresher.apply(_batches(spark, folder)).report


def refresh_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.refresh_rejects(_batches(spark, folder))


def late_arrivals_job(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.late_arrivals(ledger(spark, folder), _batches(spark, folder))


def refresh_and_rescore_job(spark: SparkSession, folder: str) -> DataFrame:
    """The flagged table after a refresh: built once from the ledger, then brought up to date from the changed months alone."""
    out = new_output(spark, "refresh-rescore")
    refresher = refresh.LedgerRefresher(spark, f"{out}/payments", f"{out}/state")
    refresher.initialise(ledger(spark, folder))
    anomalies = StoredAnomalies(spark, f"{out}/anomalies")
    anomalies.rebuild(refresher.table())
    run = refresher.apply(_batches(spark, folder))
    anomalies.refresh(refresher.months(run.months), run.months)
    return anomalies.flagged()


def publish_ledger_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each refresh batch changed; every one is published as a version of the payments table."""
    versions = VersionedLedger(spark, f"{new_output(spark, 'versions')}/payments")
    versions.initialise(ledger(spark, folder))
    versions.publish(_batches(spark, folder))
    return versions.changes()


def flag_changes_after_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    payments = ledger(spark, folder)
    after = refresh.refresh_ledger(payments, _batches(spark, folder))
    return A.flag_changes(A.detect_anomalies(payments), A.detect_anomalies(after))
