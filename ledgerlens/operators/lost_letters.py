"""Repairing names whose accented letters were lost, by the one intact name that fits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.context import stored
from ..schema import NAME_DIMENSIONS

#: What stands for a character that could not be read.
LOST = "\ufffd"


def masked(name: Column) -> Column:
    """The name with every character beyond ASCII lost."""
    return F.regexp_replace(name, r"[^\x00-\x7F]", LOST)


def _fits(intact: Column, damaged: Column) -> Column:
    """Equal but for lost characters, given that both are equal when masked."""
    places = F.sequence(F.lit(1), F.length(damaged))
    at = lambda text, i: F.substring(text, i, F.lit(1))
    return F.forall(places, lambda i: (at(damaged, i) == LOST) | (at(damaged, i) == at(intact, i)))


def restored_names(payments: DataFrame) -> DataFrame:
    """Names with lost characters, and for each the one intact name of its dimension that fits, if there is just one.

    Works on distinct names. Intact names are joined by their masked form. A damaged name that
    lost all its characters beyond ASCII equals its own masked form, so counting intact names per
    form is enough; only names that kept some are compared with each intact name.
    """
    dims = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("name")) for d in NAME_DIMENSIONS])
    counted = stored(payments.select(F.inline(dims)).where("name is not null").groupBy("dimension", "name").agg(
        F.count(F.lit(1)).alias("line_count")).withColumn("form", masked(F.col("name"))), "distinct-names")
    damaged = counted.where(F.contains("name", F.lit(LOST)))
    intact = counted.where(~F.contains("name", F.lit(LOST))).select("dimension", "form", F.col("name").alias("intact"))
    found = [F.count("intact").alias("candidates"), F.min("intact").alias("restored")]
    whole = damaged.where("name = form").join(intact.groupBy("dimension", "form").agg(*found), ["dimension", "form"], "left")
    partly = damaged.where("name <> form").join(intact, ["dimension", "form"], "left").withColumn(
        "intact", F.when(_fits(F.col("intact"), F.col("name")), F.col("intact"))).groupBy("dimension", "form", "name", "line_count").agg(*found)
    both = whole.select("dimension", "name", "line_count", "candidates", "restored").union(partly.select("dimension", "name", "line_count", "candidates", "restored"))
    return both.select("dimension", "name", F.when(F.col("candidates") == 1, F.col("restored")).alias("restored_name"),
                       F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), "line_count")


def with_restored_names(payments: DataFrame, restored: DataFrame) -> DataFrame:
    """`payments` with damaged names replaced where `restored_names` found one; every line stays once."""
    out = payments
    for column in NAME_DIMENSIONS:
        lookup = restored.where((F.col("dimension") == column) & F.col("restored_name").isNotNull()).select(
            F.col("name").alias("_damaged"), F.col("restored_name").alias("_restored"))
        out = out.join(lookup, out[column] == lookup["_damaged"], "left").withColumn(column, F.coalesce("_restored", column)).drop("_damaged", "_restored")
    return out.select(*payments.columns)
