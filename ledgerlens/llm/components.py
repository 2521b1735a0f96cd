"""Connected components of a graph of links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def components(links: DataFrame, name: str = "links") -> DataFrame:
    """Every node of `links` (columns a, b) that isn't the smallest of its component, with that smallest node.

    Columns node and component. Works by the alternating large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond": each step hangs a node's
    neighbours on the smallest of them, until every component is one star. A node with very
    many links costs no more than its links: minima are combined before the shuffle, and they
    are stored, so that Spark broadcasts them if small and can split a crowded key if not.
    Links of a node to itself, repeated links and nulls change nothing.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    edges = stored(links.where("a <> b").select(high.alias("high"), low.alias("low")).distinct(), name)
    mark = _mark(edges)
    while mark[0]:
        near = stored(
            edges.select(F.col("low").alias("node"), F.col("high").alias("other"))
            .union(edges.select("high", "low")).groupBy("node").agg(F.min("other").alias("least")), name)
        edges = stored(
            edges.join(near, edges["low"] == near["node"])
            .select("high", F.least("low", "least").alias("low")).distinct(), name)
        least = stored(edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")), name)
        if least.count() != edges.count():  # else each node hangs on one other already
            edges = stored(
                edges.join(least, edges["high"] == least["node"]).where("low <> least")
                .select(F.col("low").alias("high"), F.col("least").alias("low"))
                .union(least).distinct(), name)
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _mark(edges: DataFrame) -> tuple:
    """A count and checksum of the edges: equal marks mean that a step changed nothing."""
    mixed = F.xxhash64("high", "low")
    return tuple(edges.select(F.count(F.lit(1)), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 24))).first())
