"""Ordering, numbering and paging shared by the ledger operators.

Paging and global numbering are done without funnelling the data through one task:
a shallow page is a top-k (`TakeOrderedAndProject`), and a deep page or a full
numbering uses a range-partitioned sort whose per-partition counts (one row per
partition) are turned into offsets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.context import output_root
from ..session import shuffle_partitions

# Largest offset + page size served by a top-k; deeper pages use a distributed numbering.
TOP_K_LIMIT = 100_000


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "position", dtype: str = "int") -> DataFrame:
    """The first `k` rows in `order`, numbered from 1 in column `name`.

    Planned as a top-k sort holding at most `k` rows per task; the numbering runs on
    those `k` rows only.
    """
    head = df.orderBy(*order).limit(int(k))
    numbered = head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast(dtype))
    return numbered.select(name, *[c for c in df.columns])


def with_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number every row of `df` from 1 in `order`, as a bigint column `name`.

    The frame is range-partitioned on the order and sorted within partitions; each
    row's position is the number of rows in earlier partitions plus its place in its
    own. The per-partition counts have one row per partition, so broadcasting them is
    bounded by the partition count. Ties must be whole-row ties for the numbering to
    be reproducible, so `order` should cover every column that can differ.
    """
    spark = df.sparkSession
    parts = shuffle_partitions(spark)
    output_root(spark)
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    # Ranges come from a sample, so a second run could cut them elsewhere: count and number one stored copy.
    tagged = ranged.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    local = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(name, (F.col("_before") + local + 1).cast("long"))
    return out.select(name, *df.columns)


@dataclass(frozen=True)
class PageInfo:
    row_count: int
    pages: int
    page: int
    page_size: int

    @property
    def first(self) -> int:
        return (self.page - 1) * self.page_size + 1

    @property
    def last(self) -> int:
        return self.page * self.page_size

    def frame(self, spark: SparkSession) -> DataFrame:
        """One row (row_count, pages, page)."""
        return spark.createDataFrame([(self.row_count, self.pages, self.page)], "row_count long, pages long, page long")


def clamp_page_size(page_size: int | None, default: int, low: int | None, high: int | None) -> int:
    size = default if page_size is None else int(page_size)
    if low is not None:
        size = max(size, low)
    if high is not None:
        size = min(size, high)
    return max(size, 1)


def page_numbers(row_count: int, page: int | None, page_size: int, at_least_one: bool) -> PageInfo:
    """Pages needed for `row_count` rows and the requested page clamped into range."""
    pages = math.ceil(row_count / page_size) if row_count else 0
    if at_least_one:
        pages = max(pages, 1)
    wanted = 1 if page is None else int(page)
    clamped = min(max(wanted, 1), max(pages, 1))
    return PageInfo(row_count, pages, clamped, page_size)


def page_info_frame(df: DataFrame, page: int | None, page_size: int, at_least_one: bool) -> DataFrame:
    """One row (row_count, pages, page) computed lazily from `df`."""
    size = F.lit(int(page_size)).cast("long")
    n = F.count(F.lit(1))
    pages = F.when(n > 0, F.ceil(n / size)).otherwise(F.lit(0)).cast("long")
    if at_least_one:
        pages = F.greatest(pages, F.lit(1).cast("long"))
    wanted = F.lit(1 if page is None else int(page)).cast("long")
    clamped = F.least(F.greatest(wanted, F.lit(1).cast("long")), F.greatest(pages, F.lit(1).cast("long")))
    return df.agg(n.alias("row_count"), pages.alias("pages"), clamped.alias("page"))


def page_rows(df: DataFrame, order: list[Column], info: PageInfo, name: str = "position") -> DataFrame:
    """The rows of one page of `df` in `order`, numbered over the whole order."""
    if info.last <= TOP_K_LIMIT:
        head = top_k(df, order, info.last, name=name, dtype="long")
        return head.where(F.col(name) >= info.first)
    numbered = with_positions(df, order, name)
    return numbered.where((F.col(name) >= info.first) & (F.col(name) <= info.last))


def paged(df: DataFrame, order: list[Column], page: int | None, page_size: int, at_least_one: bool,
          name: str = "position", row_count: int | None = None) -> tuple[DataFrame, PageInfo]:
    """Clamp the page and return its rows; they are counted first (one action) unless `row_count` is given."""
    info = page_numbers(df.count() if row_count is None else row_count, page, page_size, at_least_one)
    return page_rows(df, order, info, name), info


def ascending_all(columns: list[str]) -> list[Column]:
    """Ascending order on every column, nulls last: a full tie-break."""
    return [F.col(c).asc_nulls_last() for c in columns]
