"""Drill-down from one buyer, vendor or category to where its money went.

A drill scope is a parent column equal to one value, optionally narrowed by a child
value and a year. The per-parent variants compute the same answers for every parent
value in one pass, for precomputing a whole dimension.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import amount_of, in_year, payment_year
from ..schema import DRILL_CHILDREN, LEDGER_COLUMNS, NAME_DIMENSIONS
from .common import PageInfo, clamp_page_size, paged, top_k
from .explore import record_order

BREAKDOWN_LIMIT = 500


@dataclass(frozen=True)
class DrillScope:
    """Which lines a drill-down looks at."""

    parent: str = "buyer"
    parent_value: str | None = None
    child: str | None = None
    child_value: str | None = None
    year: int | None = None

    def resolved_child(self) -> str:
        """The child column; by default the first of buyer, vendor, category, invoice number that is not the parent."""
        if self.parent not in NAME_DIMENSIONS:
            raise ValueError(f"unknown parent {self.parent!r}")
        child = self.child or next(c for c in DRILL_CHILDREN if c != self.parent)
        if child not in DRILL_CHILDREN or child == self.parent:
            raise ValueError(f"child {child!r} cannot drill parent {self.parent!r}")
        return child


def scope_lines(payments: DataFrame, scope: DrillScope, with_year: bool = True) -> DataFrame:
    """Lines of the scope; the year applies only when `with_year`."""
    child = scope.resolved_child()
    out = payments.where(F.col(scope.parent) == scope.parent_value)
    if scope.child_value is not None:
        out = out.where(F.col(child) == scope.child_value)
    if with_year and scope.year is not None:
        out = out.where(in_year(F.col("payment_date"), scope.year))
    return out


def drill_records(payments: DataFrame, scope: DrillScope) -> DataFrame:
    """The scope's lines as (payment_date, parent_value, child_value, invoice_no, amount value)."""
    child = scope.resolved_child()
    lines = scope_lines(payments, scope)
    return lines.select(
        "payment_date",
        F.col(scope.parent).alias("parent_value"),
        F.col(child).alias("child_value"),
        "invoice_no",
        amount_of(lines).alias("amount"),
    )


_RECORD_COLUMNS = ["payment_date", "parent_value", "child_value", "invoice_no", "amount"]


def drill_records_page(payments: DataFrame, scope: DrillScope, page: int | None = 1,
                       page_size: int | None = 100) -> tuple[DataFrame, PageInfo]:
    """One page of the scope's lines, newest first; page size clamped to 25..500."""
    size = clamp_page_size(page_size, 100, 25, 500)
    records = drill_records(payments, scope)
    rows, info = paged(records, record_order(_RECORD_COLUMNS), page, size, at_least_one=True)
    return rows.select("position", *_RECORD_COLUMNS), info


def drill_yearly_totals(payments: DataFrame, scope: DrillScope) -> DataFrame:
    """Net per year of dated scope lines, ignoring the scope's year; 0 when nothing is summed."""
    lines = scope_lines(payments, scope, with_year=False).where(F.col("payment_date").isNotNull())
    return lines.groupBy(payment_year(F.col("payment_date")).alias("year")).agg(
        F.coalesce(F.sum(amount_of(payments)), F.lit(0.0)).alias("net")
    )


def _breakdown_order() -> list[Column]:
    return [F.abs(F.col("_sum")).desc_nulls_last(), F.col("child_value").asc()]


def drill_breakdown(payments: DataFrame, scope: DrillScope, limit: int = BREAKDOWN_LIMIT) -> DataFrame:
    """Net sum and line count per non-null child value, largest absolute sum first, top `limit`."""
    child = scope.resolved_child()
    lines = scope_lines(payments, scope).where(F.col(child).isNotNull())
    grouped = lines.groupBy(F.col(child).alias("child_value")).agg(
        F.sum(amount_of(payments)).alias("_sum"), F.count(F.lit(1)).alias("line_count")
    )
    head = top_k(grouped, _breakdown_order(), limit)
    return head.select("position", "child_value", F.coalesce("_sum", F.lit(0.0)).alias("total"), "line_count")


def breakdown_all_parents(payments: DataFrame, parent: str = "buyer", child: str | None = None,
                          limit: int = BREAKDOWN_LIMIT) -> DataFrame:
    """The breakdown of every non-null parent value at once, top `limit` children each.

    The `row_number() <= limit` filter is planned as a window group limit, which keeps
    at most `limit` rows per parent in each task before the shuffle, so a parent with
    a third of all lines and millions of children still moves only `limit` rows per task.
    """
    child = DrillScope(parent=parent, child=child).resolved_child()
    lines = payments.where(F.col(parent).isNotNull() & F.col(child).isNotNull())
    grouped = lines.groupBy(F.col(parent).alias("parent_value"), F.col(child).alias("child_value")).agg(
        F.sum(amount_of(payments)).alias("_sum"), F.count(F.lit(1)).alias("line_count")
    )
    rank = F.row_number().over(Window.partitionBy("parent_value").orderBy(*_breakdown_order()))
    ranked = grouped.withColumn("position", rank).where(F.col("position") <= limit)
    return ranked.select(
        "parent_value", F.col("position").cast("int").alias("position"), "child_value",
        F.coalesce("_sum", F.lit(0.0)).alias("total"), "line_count",
    )


def yearly_totals_all_parents(payments: DataFrame, parent: str = "buyer") -> DataFrame:
    """Net per (parent value, year) over dated lines with a parent value; 0 when nothing is summed."""
    if parent not in NAME_DIMENSIONS:
        raise ValueError(f"unknown parent {parent!r}")
    lines = payments.where(F.col(parent).isNotNull() & F.col("payment_date").isNotNull())
    return lines.groupBy(F.col(parent).alias("parent_value"), payment_year(F.col("payment_date")).alias("year")).agg(
        F.coalesce(F.sum(amount_of(payments)), F.lit(0.0)).alias("net")
    )
