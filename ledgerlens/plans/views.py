"""The four screens of the viewer, each as a set of DataFrames.

A screen bundles the outputs one request needs. `as_rows` lays a bundle out as one
long frame of (part, payload) with each row as JSON, for serving or saving together.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import anomalies as A
from ..operators import drilldown as D
from ..operators import explore as E
from ..operators import reports as R
from .context import stored


def as_rows(bundle) -> DataFrame:
    """One frame holding every part of a screen: (part, payload JSON)."""
    out = None
    for f in fields(bundle):
        df = getattr(bundle, f.name)
        if not isinstance(df, DataFrame):
            continue
        part = df.select(F.lit(f.name).alias("part"), F.to_json(F.struct(*df.columns)).alias("payload"))
        out = part if out is None else out.unionByName(part)
    return out


@dataclass
class ExplorerView:
    totals: DataFrame
    facets: DataFrame
    records: DataFrame
    page_info: DataFrame
    years: DataFrame


def explorer_view(payments: DataFrame, fixes: DataFrame | None = None, year=None, buyer=None, vendor=None,
                  category=None, page=1, page_size=50) -> ExplorerView:
    totals = stored(E.totals(E.filter_payments(payments, year, buyer, vendor, category)), "explorer-totals")
    facets = E.facet_counts(payments, year, buyer, vendor, category)
    if fixes is not None:
        facets = E.facet_labels(facets, fixes)
    found = totals.first()["row_count"]
    records, info = E.newest_records_page(payments, year, buyer, vendor, category, page, page_size, row_count=found)
    return ExplorerView(
        totals=totals,
        facets=facets,
        records=records,
        page_info=info.frame(payments.sparkSession),
        years=E.available_years(payments),
    )


@dataclass
class DrilldownView:
    yearly: DataFrame
    breakdown: DataFrame
    records: DataFrame
    page_info: DataFrame


def drilldown_view(payments: DataFrame, scope: D.DrillScope, page=1, page_size=100) -> DrilldownView:
    records, info = D.drill_records_page(payments, scope, page, page_size)
    return DrilldownView(
        yearly=D.drill_yearly_totals(payments, scope),
        breakdown=D.drill_breakdown(payments, scope),
        records=records,
        page_info=info.frame(payments.sparkSession),
    )


@dataclass
class ReportsView:
    buyer_summary: DataFrame
    category_summary: DataFrame
    totals: DataFrame
    footer: DataFrame
    years: DataFrame
    trend: DataFrame


def reports_view(payments: DataFrame, mode: str = "by_buyer", buyer=None, category=None, year=None) -> ReportsView:
    selection = buyer if mode == "by_buyer" else category
    scope_buyer = buyer if mode == "by_buyer" else None
    scope_category = category if mode == "by_category" else None
    series = R.yearly_series(payments, mode, buyer, category)
    return ReportsView(
        buyer_summary=R.dimension_summary(payments, "buyer"),
        category_summary=R.dimension_summary(payments, "category"),
        totals=R.report_totals(payments, mode, selection, year),
        footer=R.report_grand_total(payments, mode, selection, year),
        years=E.available_years(payments, scope_buyer, scope_category),
        trend=R.dense_trend_matrix(series),
    )


@dataclass
class AnomaliesView:
    page: DataFrame
    history: DataFrame
    page_info: DataFrame
    filter_values: DataFrame
    summary: DataFrame


def anomalies_view(flagged: DataFrame, yearly: DataFrame, year=None, direction=None, dimension="category",
                   value=None, page=1, page_size=100) -> AnomaliesView:
    rows, info = A.rank_anomalies(flagged, year, direction, dimension, value, page, page_size)
    return AnomaliesView(
        page=rows,
        history=A.anomaly_history(rows.drop("rank"), yearly),
        page_info=info.frame(flagged.sparkSession),
        filter_values=A.anomaly_filter_values(flagged, dimension),
        summary=A.anomaly_summary(flagged, dimension, value),
    )
