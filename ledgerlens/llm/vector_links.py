"""Near-duplicate vectors by spherical-cap filters.

A filter is a random direction; a vector passes it when it points that way strongly enough.
Vectors at a small angle pass mostly the same filters, others hardly ever share one. The
directions are a product code: a random rotation halves each vector, each half has a small
code book, and a direction is any pair of one code from each. So a vector's filters are
decoded from two short lists of inner products, without trying every pair. The books grow
with the table, so that a filter keeps few vectors however many there are.

Vectors that share a filter and a label are compared exactly, in double precision. A pair
that shares several filters is counted in the first. A filter that very many vectors pass
is split into tiles of bounded size that are compared two by two; only counts and a
spanning set of links leave a tile, never all its pairs.

Equal vectors of a label are compared as one that counts as often as it occurs, so copies
cost no more than single vectors. Only vectors of the same length are compared.

Odd input: vectors that are null, zero or hold null or non-finite numbers link with nothing,
nor do those with a null label. Repeated rows are vectors of their own, equal to each other.
Rows without an id link like any other, but name no component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored
from .components import components

TILE = 256
PASSED = "label string, id long, n long, vector array<double>, filters array<int>"
FOUND = "id long, links long, root long"


def code_books(dimensions: int, size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes for the two halves of a vector; the rotation of the halves is already worked into them."""
    draw = np.random.default_rng(seed)
    turn = np.linalg.qr(draw.standard_normal((dimensions, dimensions)))[0]
    half = dimensions // 2
    return (turn[:, :half] @ draw.standard_normal((half, size)), turn[:, half:] @ draw.standard_normal((dimensions - half, size)))


def passed_filters(vectors: np.ndarray, codes: list[tuple[np.ndarray, np.ndarray]], least: float) -> list[np.ndarray]:
    """The filters, in rising order, that each unit vector passes."""
    rows, names = [], []
    for number, books in enumerate(codes):
        left, right = (vectors @ b for b in books)
        size = left.shape[1]
        row, code = np.nonzero(left + right.max(axis=1, keepdims=True) >= least)  # codes that some partner can lift over it
        at, partner = np.nonzero(left[row, code][:, None] + right[row] >= least)
        rows.append(row[at])
        names.append(((number * size + code[at]) * size + partner).astype(np.int32))
    row, name = np.concatenate(rows), np.concatenate(names)
    order = np.argsort(row, kind="stable")
    return np.split(name[order], np.searchsorted(row[order], np.arange(1, len(vectors))))


def _compare(vectors: np.ndarray, copies: np.ndarray, filters: list[np.ndarray], here: int, sides: np.ndarray, both: bool, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a tile: its links that no earlier filter has, copies included, and the first vector it is connected to."""
    linked = vectors @ vectors.T >= least
    np.fill_diagonal(linked, False)
    if both:
        linked &= sides[:, None] != sides[None, :]
    root = np.arange(len(vectors))
    if not linked.any():
        return np.zeros(len(vectors), np.int64), root
    earlier = [f[:np.searchsorted(f, here)] for f in filters]
    names, flat = np.unique(np.concatenate(earlier), return_inverse=True)
    passed = np.zeros((len(vectors), len(names)), np.float32)
    passed[np.repeat(np.arange(len(vectors)), list(map(len, earlier))), flat] = 1
    counted = linked & (passed @ passed.T == 0)
    while True:
        new = np.minimum(root, np.where(linked, root[None, :], len(root)).min(axis=1))
        if (new == root).all():
            return counted @ copies, root
        root = new


def near_vectors(rows: DataFrame, vector: str = "embedding", label: str = "label", key: str = "vec_id",
                 cosine: float = 0.93, lists: float = 24.0, codes: int = 8, bucket: int = 128, seed: int = 11) -> DataFrame:
    """Per row: its id, `n_links` (others of its label at `cosine` or more) and `component_id`.

    `lists` is how many filters a vector passes on average: more find more of the pairs that
    are barely close enough. They come from several independent `codes`, since a vector can
    lie badly for one of them. `bucket` is how many vectors of a label pass a filter on average.
    """
    given = rows.select(rows[key].cast("long").alias("id"), rows[label].cast("string").alias("label"),
                        rows[vector].cast("array<double>").alias("vector"))
    sound = F.expr("label is not null and size(vector) > 0") & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(
        "vector", lambda x: x != 0)
    same = [F.when(sound, F.xxhash64(F.lit(i), "label", "vector")).alias(f"same{i}") for i in (1, 2)]  # 128 bits tell vectors apart
    keyed = given.select("*", *same)
    single = stored(keyed.where("same1 is not null").groupBy("same1", "same2").agg(
        F.min("id").alias("least"), F.count(F.lit(1)).alias("n"), F.first("label").alias("label"), F.first("vector").alias("vector"),
    ).withColumn("id", F.monotonically_increasing_id()), "vector-single")
    sizes = single.groupBy("label", F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    shapes = sizes.groupBy("size").agg(F.max("n").alias("most")).orderBy("size").collect()
    if not shapes:
        return given.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    found = reduce(DataFrame.union, [
        _links(single.where(F.size("vector") == s["size"]), s["size"], s["most"], cosine, lists, codes, bucket, seed) for s in shapes])
    counts = found.groupBy(F.col("id").alias("found")).agg(F.sum("links").alias("links"))
    reached = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), "vector-components")
    groups = stored(single.join(counts, F.col("id") == F.col("found"), "left").join(reached, F.col("id") == F.col("node"), "left").select(
        "same1", "same2", "least", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")), "vector-groups")
    names = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = groups.join(names, "component").select("same1", "same2", "n_links", "component_id")
    return keyed.select("id", "same1", "same2").join(named, ["same1", "same2"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def _links(single: DataFrame, dimensions: int, most: int, cosine: float, lists: float, codes: int, bucket: int, seed: int) -> DataFrame:
    """Links among different vectors of one length, of which a label has at most `most`: see FOUND."""
    share = min(0.05, bucket / most)
    limit = NormalDist().inv_cdf(1 - share)
    size = max(2, math.ceil(math.sqrt(lists / codes / share)))
    books = [code_books(dimensions, size, seed + i) for i in range(codes)]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                x = part.column(3).flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                found = passed_filters(x, books, limit)
                ends = np.concatenate([[0], np.cumsum(list(map(len, found)))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    part.column(1), part.column(0), part.column(2),
                    pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), pa.array(x.ravel())),
                    pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found))),
                ], ["label", "id", "n", "vector", "filters"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for here, both, ids, copies, sides, vectors, filters in zip(*(batch.column(i) for i in range(7))):
                ids, copies, sides = (np.array(x.values.to_numpy(zero_copy_only=False)) for x in (ids, copies, sides))
                x = vectors.values.flatten().to_numpy().reshape(len(ids), -1)
                order = np.argsort(ids)
                order = order[np.concatenate([[True], np.diff(ids[order]) > 0])]
                lists = [f.values.to_numpy() for f in filters.values]
                links, root = _compare(x[order], copies[order], [lists[i] for i in order], here.as_py(), sides[order], both.as_py(), cosine)
                use = (links > 0) | (root != np.arange(len(root)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[order][use]), pa.array(links[use]), pa.array(ids[order][root[use]])], ["id", "links", "root"])

    passed = stored(single.select("id", "label", "n", "vector").mapInArrow(decode, PASSED), "vector-filters")
    each = passed.select("label", "id", F.explode("filters").alias("filter"))
    crowds = stored(each.groupBy("label", "filter").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"), F.count(F.lit(1)).alias("size"))
                    .where("size > 1").drop("size"), "vector-crowds")
    spread = passed.select("*", F.explode("filters").alias("filter")).join(crowds, ["label", "filter"])
    side = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    tiles = spread.withColumn("side", side).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).groupBy(
        "label", "filter", F.least("side", "other").alias("a"), F.greatest("side", "other").alias("b"),
    ).agg(*[F.collect_list(c).alias(c) for c in ("id", "n", "side", "vector", "filters")])
    return stored(tiles.select("filter", F.expr("a <> b").alias("both"), "id", "n", "side", "vector", "filters").mapInArrow(compare, FOUND), "vector-links")
