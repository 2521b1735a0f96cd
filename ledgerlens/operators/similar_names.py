"""Vendor names so alike that they may be one supplier entered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.context import stored


def _one_removed(text: str) -> Column:
    """All texts that removing one character from the column `text` gives."""
    places = F.sequence(F.lit(0), F.length(text) - 1)
    shorter = F.transform(places, lambda i: F.concat(F.left(text, i), F.substring(text, i + 2, F.length(text))))
    return F.when(F.length(text) > 0, shorter)


def similar_names(names: DataFrame, max_edits: int = 1) -> DataFrame:
    """Pairs of names (column `name`, distinct) that at most `max_edits` edits of single characters make equal but for case.

    Their digits must be the same in the same order, since numbers tell branches apart.

    Two such names become equal when up to `max_edits` characters are removed from each. So
    every name is stored under what remains of it after each choice of removals, and names
    that meet are compared in full. Few names can meet in one place: they all are that rest
    with `max_edits` characters put in. A name of n characters has about n ** max_edits rests,
    so keep `max_edits` small.
    """
    lowered = names.select("name", F.lower("name").alias("plain"), F.regexp_replace("name", "[^0-9]", "").alias("digits"))
    rests = lowered.withColumn("rest", F.col("plain"))
    places = rests
    for _ in range(max_edits):
        rests = rests.withColumn("rest", F.explode(_one_removed("rest"))).distinct()
        places = places.unionByName(rests)
    places = stored(places.select("name", "plain", "digits", F.xxhash64("digits", "rest").alias("place")), "name-places")
    a, b = places.alias("a"), places.alias("b")
    edits = F.when(F.col("a.name") < F.col("b.name"), F.levenshtein("a.plain", "b.plain", max_edits))  # each pair once, no name with itself
    met = a.join(b, (F.col("a.place") == F.col("b.place")) & (F.col("a.digits") == F.col("b.digits")))
    alike = met.select(F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), edits.alias("edits"))
    return alike.where("edits >= 0").distinct()


def similar_vendors(payments: DataFrame, names: DataFrame, max_edits: int = 1) -> DataFrame:
    """Pairs of alike vendors with their numbers of lines and of buyers that have paid both.

    `payments` has unified names, and `names` is what `unify_names` gives.
    """
    lines = names.where("dimension = 'vendor'").groupBy(F.col("unified_name").alias("name")).agg(F.sum("line_count").alias("lines"))
    pairs = stored(similar_names(lines.select("name"), max_edits), "alike")
    for side in "ab":
        pairs = pairs.join(lines.select(F.col("name").alias(f"name_{side}"), F.col("lines").alias(f"lines_{side}")), f"name_{side}")
    in_pairs = pairs.select(F.explode(F.array("name_a", "name_b")).alias("vendor")).distinct()
    buyers = payments.where("buyer is not null").join(in_pairs, "vendor", "left_semi").select("vendor", "buyer").distinct()
    both = (
        pairs.select("name_a", "name_b").join(buyers.withColumnRenamed("vendor", "name_a"), "name_a")
        .join(buyers.withColumnRenamed("vendor", "name_b"), ["name_b", "buyer"])
        .groupBy("name_a", "name_b").agg(F.count(F.lit(1)).alias("shared_buyers"))
    )
    return pairs.join(both, ["name_a", "name_b"], "left").select(
        F.col("name_a").alias("vendor_a"), F.col("name_b").alias("vendor_b"), "edits", "lines_a", "lines_b",
        F.coalesce("shared_buyers", F.lit(0)).cast("long").alias("shared_buyers"))
