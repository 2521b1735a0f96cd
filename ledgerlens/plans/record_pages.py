"""Record pages that cost the same however far down they are.

The lines are sorted once, newest first, numbered, and stored in blocks of consecutive
positions. A page then opens only the folder or two that hold its positions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.common import PageInfo, page_numbers, with_positions
from ..operators.explore import record_order
from ..schema import LEDGER_COLUMNS, LEDGER_SCHEMA


def save_record_pages(payments: DataFrame, path: str, block: int = 1_000_000) -> None:
    """Writes all lines in the order of `newest_records_page`, `block` positions to a folder."""
    numbered = with_positions(payments.select(*LEDGER_COLUMNS), record_order(list(LEDGER_COLUMNS)))
    numbered.withColumn("block", F.floor((F.col("position") - 1) / block)).write.partitionBy("block").parquet(f"{path}/blocks")
    size = payments.sparkSession.createDataFrame([(payments.count(), block)], "row_count long, block long")
    size.coalesce(1).write.parquet(f"{path}/size")


def saved_records_page(spark: SparkSession, path: str, page: int | None = 1, page_size: int = 50) -> tuple[DataFrame, PageInfo]:
    """One page of all lines, newest first, numbered over the whole order; the page is clamped to those there are."""
    size = spark.read.parquet(f"{path}/size").first()
    info = page_numbers(size.row_count, page, page_size, at_least_one=False)
    last = min(info.last, size.row_count)
    if not last:
        return spark.createDataFrame([], T.StructType([T.StructField("position", T.LongType()), *LEDGER_SCHEMA.fields])), info
    blocks = range((info.first - 1) // size.block, (last - 1) // size.block + 1)
    rows = spark.read.parquet(*[f"{path}/blocks/block={b}" for b in blocks])
    return rows.where(F.col("position").between(info.first, last)).orderBy("position"), info
