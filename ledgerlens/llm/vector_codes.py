"""Compressing vectors into short codes, one byte for each of 16 parts.

Every part has a codebook of up to 64 entries, learned by k-means over all vectors. Components
are whole numbers, floor(256 * x), so that sums and distances are exact and the same on every
cluster.

Few parts change their entry in later rounds. When a part is compared with all entries, the
distance to the second nearest is kept together with the round, and so are the codebooks of all
rounds. Later no other entry can have come nearer than that distance less the way that the
entries really moved since that round. This net way is at most the sum of the ways of each
round, so the bound is tighter than one that adds those up. Only where the bound leaves doubt is
the part compared with all entries anew.

Odd input: vectors that are null or hold null or non-finite components are left out. Components
beyond 4096 count as 4096, likewise below. Vectors of each length have codebooks of their own; a
length that 16 doesn't divide is filled up with zeros. With fewer than 64 vectors a codebook has
fewer entries. Repeated rows and rows without an id are coded like any other; the latter start
no entry unless there are too few others. An empty table gives no codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

PARTS, ENTRIES, LARGEST = 16, 64, 4096 * 256
STATE = "id long, label string, x array<int>, code binary, stamp binary, bound binary, error long"


def distances(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distances of vectors to all entries of one part; whole numbers below 2 ** 53, so exact."""
    return (x * x).sum(axis=1)[:, None] - 2 * (x @ book.T) + (book * book).sum(axis=1)


def assign(x: np.ndarray, books: list[np.ndarray], code: np.ndarray, stamp: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """Moves all vectors of one part to the nearest entry of the last of `books`; gives their squared distances.

    `stamp` is the round in which a vector was last compared with all entries, -1 for never,
    and `bound` its distance to the second nearest entry then. Both are brought up to date.
    """
    book, now = books[-1], len(books) - 1
    squared = ((x - book[np.minimum(code, len(book) - 1)]) ** 2).sum(axis=1)
    least = np.full(len(x), -1.0)
    for then in range(now):
        moved = np.sqrt(((book - books[then]) ** 2).sum(axis=1))
        furthest = moved.argmax()
        others = np.delete(moved, furthest).max(initial=0)
        since = stamp == then
        least[since] = bound[since] - np.where(code[since] == furthest, others, moved[furthest])
    doubt = np.flatnonzero(np.sqrt(squared) >= least * (1 - 1e-9) - 1e-9)
    if len(doubt):
        every = distances(x[doubt], book)
        code[doubt] = every.argmin(axis=1)  # of equal entries the first
        squared[doubt] = every[np.arange(len(doubt)), code[doubt]]
        every[np.arange(len(doubt)), code[doubt]] = np.inf
        bound[doubt] = np.sqrt(every.min(axis=1))
        stamp[doubt] = now
    return squared


def _array(column: pa.Array, kind: str, width: int) -> np.ndarray:
    """Rows of binary or list values of equal size as a writable table."""
    if pa.types.is_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width).copy()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def _binary(table: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in table], pa.binary())


def _reassigned(state: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """`state` with every part at its nearest entry of the last of `books`."""
    history = state.sparkSession.sparkContext.broadcast(books)

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = history.value
        for batch in batches:
            x = _array(batch.column(2), "f8", 0).reshape(len(batch), PARTS, -1)
            code, stamp, bound = (_array(batch.column(i), kind, PARTS) for i, kind in ((3, "u1"), (4, "i1"), (5, "<f8")))
            error = np.zeros(len(batch))
            for p in range(PARTS):
                columns = [np.ascontiguousarray(t[:, p]) for t in (code, stamp, bound)]
                error += assign(x[:, p], [b[p] for b in books], *columns)
                code[:, p], stamp[:, p], bound[:, p] = columns
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], _binary(code), _binary(stamp), _binary(bound), pa.array(error.astype(np.int64))], batch.schema.names)

    return state.mapInArrow(moved, STATE)


def _means(state: DataFrame, book: np.ndarray) -> np.ndarray:
    """`book` with each entry replaced by the mean, rounded down, of the parts that are at it."""
    parts, entries, width = book.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            x = _array(batch.column(0), "i8", 0).reshape(len(batch) * parts, width)
            at = (_array(batch.column(1), "u1", parts).astype(np.int64) + np.arange(parts) * entries).ravel()
            order = np.argsort(at, kind="stable")
            first = np.flatnonzero(np.diff(at[order], prepend=-1))
            total[at[order[first]]] += np.add.reduceat(np.column_stack([x, np.ones(len(x), np.int64)])[order], first)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], ["place", "total"])

    total = np.zeros(parts * entries * (width + 1), np.int64)
    for place, value in state.select("x", "code").mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        total[place] = value
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, -1:]
    return np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), book).astype(np.float64)


def compress(rows: DataFrame, vector: str = "embedding", label: str = "label", key: str = "vec_id", rounds: int = 2) -> DataFrame:
    """Per vector: id, `code` (two hex digits a part), squared `error`, its sum by label, and a digest of the codebooks."""
    given = rows.select(rows[key].cast("long").alias("id"), rows[label].cast("string").alias("label"), rows[vector].cast("array<double>").alias("v"))
    sound = given.where("v is not null").where(~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    whole = F.transform("v", lambda x: F.floor(F.greatest(F.least(x * 256, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    fill = F.greatest(F.ceil(F.size("v") / PARTS), F.lit(1)).cast("int") * PARTS - F.size("v")
    blank = F.lit(bytes(PARTS))
    start = stored(sound.select(
        "id", "label", F.concat(whole, F.array_repeat(F.lit(0), fill)).alias("x"), F.size("v").alias("size"), blank.alias("code"),
        F.lit(b"\xff" * PARTS).alias("stamp"), F.lit(bytes(8 * PARTS)).alias("bound"), F.lit(0).cast("long").alias("error")), "vector-parts")

    coded = [_compressed(start.where(F.col("size") == r["size"]).drop("size"), rounds) for r in start.select("size").distinct().orderBy("size").collect()]
    if not coded:
        return start.select("id", F.lit("").alias("code"), "error", F.col("error").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    codes = stored(reduce(DataFrame.union, coded), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("id", "code", "error", "label_error", "codebooks_sha256")


def _compressed(state: DataFrame, rounds: int) -> DataFrame:
    """The codes of vectors of one length."""
    first = state.orderBy(F.asc_nulls_last("id"), "x").select("x").limit(ENTRIES).collect()
    books = [np.array([r.x for r in first], np.float64).reshape(len(first), PARTS, -1).transpose(1, 0, 2)]
    for _ in range(rounds):
        state = stored(_reassigned(state, books), "vector-state")
        books.append(_means(state, books[-1]))
    digest = hashlib.sha256(",".join(map(str, books[-1].astype(np.int64).ravel().tolist())).encode()).hexdigest()
    return _reassigned(state, books).select("id", "label", F.lower(F.hex("code")).alias("code"), "error", F.lit(digest).alias("codebooks_sha256"))
