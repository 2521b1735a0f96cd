"""What the corpus operators share: stored intermediate tables, words and column handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.context import new_output


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the session's shared work folder and read back.

    Cuts the lineage in a way that outlives executors, and lets Spark see the table's
    true size, so that it broadcasts a small one by itself and shuffles a large one.
    """
    path = new_output(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space; null has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def own_columns(df: DataFrame, *names: str) -> DataFrame:
    """Only the named columns, so that a caller's further columns can't clash with ours."""
    return df.select(*[df[n] for n in names])
