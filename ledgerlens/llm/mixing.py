"""Mixing sources of a corpus to target weights.

A source's weight is its share of all words, raised to an exponent and normalised: 1 keeps
the natural mix, 0 makes all sources equal. The exponent is bisected to the most even mix
that stays within a limit on entropy, on how often a source is repeated, or both.

The weights are realised in words. Each source is dealt into blocks by hash. An epoch
passes over all of a source's blocks in a permutation of its own; the last epoch stops at
the block that meets the source's budget. A block's turn in its source's run is its `slot`
between 0 and 1: sorted by slot, any stretch of the mix holds the sources in their weights.

Without a budget the run is as long as it takes to use every document at least once, so
nothing is dropped and rarer sources are repeated.

Odd input: a null source is a source of its own. A source without words has no weight; its
documents are used once, or not at all under a budget. Repeated rows are dealt row by row.
An empty table gives an empty mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from .common import stored, words_of

BLOCKS = 1024


def permuted(block: Column, seed: Column) -> Column:
    """A block's rank in a permutation of all blocks that `seed` picks.

    Multiplying by odd numbers and folding high bits into low ones are both reversible
    among BLOCKS = 2^10 numbers, so different blocks get different ranks.
    """
    part = lambda shift: F.shiftright(seed, shift).bitwiseAND(F.lit(BLOCKS - 1))
    x = (block * part(0).bitwiseOR(F.lit(1)) + part(10)).bitwiseAND(F.lit(BLOCKS - 1))
    x = x.bitwiseXOR(F.shiftright(x, 5))
    return (x * part(20).bitwiseOR(F.lit(1)) + part(30)).bitwiseAND(F.lit(BLOCKS - 1))


def _seed(epoch: Column, seed: int) -> Column:
    return F.xxhash64(F.col("source"), epoch.cast("long"), F.lit(seed))


def fit_exponent(sources: DataFrame, max_entropy: float | None, max_repeats: float | None,
                 budget: float | None, steps: int = 6) -> float:
    """The smallest exponent from 0 to 1 whose weights stay within the limits, else 1.

    `sources` has one row per source with its count of `words`. Each pass over them sums up
    all midpoints that the next four halvings could ask for.
    """
    total = sources.agg(F.sum("words")).first()[0] or 0
    if not total:
        return 1.0
    share = F.col("words") / F.lit(float(total))
    low, high = 0.0, 1.0

    def fits(z: float, plogp: float, most: float, least: float, x: float) -> bool:
        repeats = most * budget / total / z if budget else most / least
        entropy = math.log(z) - x * plogp / z
        return (max_repeats is None or repeats <= max_repeats) and (max_entropy is None or entropy <= max_entropy)

    for _ in range(steps):
        tried = [low + (high - low) * i / 16 for i in range(16)]
        sums = sources.where("words > 0").agg(*[
            s for x in tried for s in (
                F.sum(F.pow(share, F.lit(x))), F.sum(F.pow(share, F.lit(x)) * F.log(share)),
                F.max(F.pow(share, F.lit(x - 1))), F.min(F.pow(share, F.lit(x - 1))))
        ]).first()
        good = [x for i, x in enumerate(tried) if fits(*sums[4 * i:4 * i + 4], x)]
        if good and good[0] == 0.0:
            return 0.0
        high, low = (good[0], good[0] - (high - low) / 16) if good else (high, tried[-1])
    return high


def plan(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id", max_entropy: float | None = None,
         max_repeats: float | None = 1.5, budget: float | None = None, seed: int = 7) -> DataFrame:
    """One row per source: words, weight, `repeats` (epochs, with the last one's part) and `cut`.

    The last epoch takes the blocks whose rank is below `cut`.
    """
    counted = docs.select(docs[source].cast("string").alias("source"), _block(docs[key]).alias("block"),
                          F.size(words_of(docs[text])).cast("long").alias("words"))
    blocks = stored(counted.groupBy("source", "block").agg(F.sum("words").alias("words")), "mix-blocks")
    sources = stored(blocks.groupBy("source").agg(F.sum("words").alias("words")), "mix-sources")
    x = fit_exponent(sources, max_entropy, max_repeats, budget)
    total = sources.agg(F.sum(F.when(F.col("words") > 0, F.pow(F.col("words").cast("double"), F.lit(x))))).first()[0] or 1.0
    weight = F.when(F.col("words") > 0, F.pow(F.col("words").cast("double"), F.lit(x)) / total).otherwise(0.0)
    weighed = sources.withColumn("weight", weight)
    run = budget or weighed.where("weight > 0").agg(F.max(F.col("words") / F.col("weight"))).first()[0] or 0.0
    alone = F.lit(0.0 if budget else 1.0)
    weighed = stored(weighed.withColumn("repeats", F.when(F.col("weight") > 0, F.round(run * F.col("weight") / F.col("words"), 9)).otherwise(alone)), "mix-weights")
    last = F.floor("repeats") + 1
    ranked = (
        blocks.withColumnRenamed("source", "s").withColumnRenamed("words", "n")
        .join(weighed, F.col("s").eqNullSafe(F.col("source")))
        .withColumn("rank", permuted(F.col("block"), _seed(last, seed)))
        .withColumn("before", F.coalesce(F.sum("n").over(Window.partitionBy("source").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    )
    # A block belongs to the last epoch if at least half of it lies within the budget.
    taken = F.col("before") + F.col("n") / 2 <= (F.col("repeats") - F.floor("repeats")) * F.col("words")
    return stored(
        ranked.where(F.col("repeats") > F.floor("repeats")).where(taken).groupBy("source").agg((F.max("rank") + 1).alias("cut"))
        .withColumnRenamed("source", "s").join(weighed, F.col("s").eqNullSafe(F.col("source")), "right")
        .select("source", "words", "weight", "repeats", F.coalesce("cut", F.lit(0)).alias("cut")), "mix-plan")


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOCKS)).cast("long")


def mix(docs: DataFrame, planned: DataFrame, source: str = "source", key: str = "doc_id", seed: int = 7) -> DataFrame:
    """Each use of a document: its row as struct `doc`, its source's `weight`, `epoch` and `slot`."""
    rows = docs.select(F.struct("*").alias("doc"), docs[source].cast("string").alias("s"), _block(docs[key]).alias("block"))
    last = F.floor("repeats") + 1
    final = F.when(permuted(F.col("block"), _seed(last, seed)) < F.col("cut"), last).otherwise(last - 1)
    uses = rows.join(planned, F.col("s").eqNullSafe(F.col("source"))).withColumn("uses", final).where("uses > 0")
    each = uses.select("doc", "source", "weight", "repeats", "block", F.explode(F.sequence(F.lit(1).cast("long"), "uses")).alias("epoch"))
    slot = (F.col("epoch") - 1 + permuted(F.col("block"), _seed(F.col("epoch"), seed)) / BLOCKS) / F.greatest("repeats", F.lit(1.0))
    return each.select("doc", "source", "weight", "epoch", F.least(slot, F.lit(1.0)).alias("slot"))
