"""Near copies of documents by SimHash fingerprints.

A fingerprint has 64 bits; texts that share most of their word shingles differ in few of
them. Close pairs are found by the pigeonhole principle: cut into two more blocks than
bits may differ, any close pair agrees in at least two blocks, so fingerprints are joined
on every pair of blocks and the Hamming distance decides.

A block pair shared by very many fingerprints (a large family of near copies) isn't joined
with itself, as that would make all pairs. Its fingerprints are looked up by their one-bit
neighbours instead: two fingerprints are within two bits exactly if they have a common
neighbour within one bit. At most 65 different fingerprints share such a neighbour, so
this finds every link at a cost in proportion to the family.

Odd input: null and empty texts have fingerprint zero and link like any other. Exact copies
and repeated rows share a fingerprint, and so a component. Rows with a null id keep a
fingerprint and, having no id to be named by, take the smallest id that they reach.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored
from .components import components

CROWDED = 16
SLICE = 1 << 18


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's lower-cased word shingles, as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[i:] for i in range(size)]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), SLICE):
        part = hashes[at:at + SLICE]
        ones += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(shingle_words: int) -> Callable[[Column], Column]:
    """A column function from texts to fingerprints."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return prints


def close_pairs(prints: DataFrame, max_distance: int) -> DataFrame:
    """Links (a, b) that connect all different fingerprints within `max_distance` bits, at most 2.

    `prints` has one row per fingerprint: `print` and the `id` that stands for it. Where
    many lie close together, the links connect them without naming every pair.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    n = max_distance + 2
    cuts = [64 * i // n for i in range(n + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:])]
    pairs = [m | k for m, k in combinations(masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in pairs]
    keys = F.array(*[F.struct(F.lit(i).alias("pair"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    blocks = prints.select("id", "print", F.inline(keys))
    sizes = stored(blocks.groupBy("pair", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "simhash-blocks")
    shared = stored(blocks.join(sizes, ["pair", "bits"]), "simhash-shared")

    few, other = shared.where(F.col("n") <= CROWDED), shared.where(F.col("n") <= CROWDED)
    other = other.select("pair", "bits", F.col("id").alias("b"), F.col("print").alias("print_b"))
    joined = few.join(other, ["pair", "bits"]).where(F.col("id") < F.col("b"))
    found = joined.where(F.bit_count(F.col("print").bitwiseXOR(F.col("print_b"))) <= max_distance).select(F.col("id").alias("a"), "b")

    crowd = shared.where(F.col("n") > CROWDED).select("id", "print").distinct()
    flips = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.expr("print").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)))
    near = crowd.select("id", F.lit(False).alias("itself"), F.explode(flips).alias("print")).union(
        crowd.select("id", F.lit(True), "print"))
    met = near.groupBy("print").agg(F.collect_list(F.struct("id", "itself")).alias("met")).where(F.size("met") > 1)
    if max_distance == 2:
        hub = F.array_min(F.transform("met", lambda x: x["id"]))
    else:  # one bit apart: one of the two must be the meeting point itself
        hub = F.get(F.filter("met", lambda x: x["itself"]), F.lit(0))["id"]
    return found.union(met.select(hub.alias("a"), F.explode("met.id").alias("b")).where("a <> b")).distinct()


def near_copies(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Per row of `docs`: its id, `print` and `component_id`, the smallest id reachable by links."""
    prints = stored(docs.select(docs[key].alias("id"), fingerprint(shingle_words)(docs[text]).alias("print")), "simhash")
    distinct = stored(prints.groupBy("print").agg(F.min("id").alias("id")).where("id is not null"), "simhash-distinct")
    reached = components(close_pairs(distinct, max_distance), "simhash-links") if max_distance else None
    named = distinct if reached is None else distinct.join(reached, distinct["id"] == reached["node"], "left")
    named = stored(named.select("print", (F.col("id") if reached is None else F.coalesce("component", "id")).alias("component_id")), "simhash-named")
    return prints.join(named, "print", "left").select("id", "print", "component_id")
