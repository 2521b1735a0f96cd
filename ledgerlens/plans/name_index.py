"""Searching names without reading the ledger.

The index lists, for every sequence of three letters, the distinct names that hold it, in lower
case. It is sorted by sequence, so a search opens only the row groups of its own sequences. Names
that have them all are then compared with the whole text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.common import top_k
from ..schema import NAME_DIMENSIONS


def _sequences(text: Column, size: int = 3) -> Column:
    """The different runs of `size` characters in lower case; a shorter text is one itself."""
    low = F.lower(text)
    starts = F.sequence(F.lit(1), F.greatest(F.length(low) - (size - 1), F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(low, i, F.lit(size))))


def save_name_index(payments: DataFrame, path: str) -> None:
    """Writes all distinct buyers, vendors and categories, and the index to them."""
    dims = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("name")) for d in NAME_DIMENSIONS])
    payments.select(F.inline(dims)).where("name is not null").distinct().write.partitionBy("dimension").parquet(f"{path}/names")
    names = payments.sparkSession.read.schema("name string, dimension string").parquet(f"{path}/names")
    # Sorting by name too lets many names with a common sequence spread over several tasks and files.
    listed = names.select("dimension", F.explode(_sequences(F.col("name"))).alias("sequence"), "name").repartitionByRange("dimension", "sequence", "name")
    listed.sortWithinPartitions("dimension", "sequence", "name").write.partitionBy("dimension").parquet(f"{path}/sequences")


def search_saved_names(spark: SparkSession, path: str, dimension: str, text: str, limit: int = 50) -> DataFrame:
    """As `explore.search_names`: the first `limit` names that contain `text`, ignoring case."""
    if dimension not in NAME_DIMENSIONS:
        raise ValueError(f"unknown dimension {dimension!r}")
    wanted = spark.range(1).select(F.lower(F.lit(text)).alias("low"), _sequences(F.lit(text)).alias("sequences")).first()
    if len(wanted.low) < 3:  # too short for the index, so all distinct names are compared
        found = spark.read.schema("name string, dimension string").parquet(f"{path}/names").where(F.col("dimension") == dimension).select("name")
    else:
        listed = spark.read.schema("sequence string, name string, dimension string").parquet(f"{path}/sequences")
        found = listed.where((F.col("dimension") == dimension) & F.col("sequence").isin(wanted.sequences)).groupBy("name").agg(
            F.count(F.lit(1)).alias("n")).where(F.col("n") == len(wanted.sequences)).select("name")
    return top_k(found.where(F.contains(F.lower("name"), F.lit(wanted.low))), [F.col("name").asc()], limit)
