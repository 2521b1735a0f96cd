"""Reading the ledger's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import LEDGER_COLUMNS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table stored as `<folder>/<name>.parquet` (a file or a folder of files)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_payments(spark: SparkSession, path: str) -> DataFrame:
    """A payments table (flat or month-partitioned) with the six ledger columns."""
    return spark.read.parquet(path).select(*LEDGER_COLUMNS)
