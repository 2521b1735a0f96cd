"""Where jobs read their tables and write their outputs."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir, ensure_checkpoint_dir, run_folder
from ..sources.tables import read_table


def output_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the cluster's checkpoint folder.

    A local session without one gets a fresh temporary folder; a cluster session
    without one is refused, since a machine-local folder is not shared.
    """
    found = checkpoint_dir(spark)
    if found:
        return ensure_checkpoint_dir(spark, found)
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="ledgerlens-"))


def new_output(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job."""
    return run_folder(f"{output_root(spark).rstrip('/')}/outputs", name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to a fresh output folder and read back.

    For small results that several steps use: they aren't computed again, and Spark knows
    their size when it chooses how to join them.
    """
    path = new_output(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger_lines")


def busiest(df: DataFrame, column: str) -> str | None:
    """The non-null value of `column` with the most lines (ties to the smaller value)."""
    row = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(column).asc())
        .select(column)
        .first()
    )
    return None if row is None else row[0]
