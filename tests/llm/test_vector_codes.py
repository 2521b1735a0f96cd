"""Vector codes against plain k-means that compares every part with every entry."""

from __future__ import annotations

import math
from collections import Counter
from hashlib import sha256

import numpy as np

from ledgerlens.llm.vector_codes import assign, compress

SCHEMA = "vec_id long, embedding array<float>, label int, id string, x int, code int"


def plain(rows, entries=64):
    """(code, error, digest) by id, for vectors of one length that 16 divides."""
    rows = sorted(rows)
    x = np.array([[math.floor(256 * c) for c in v] for _, v, _ in rows]).reshape(len(rows), 16, -1)
    book = x[:entries].transpose(1, 0, 2).copy()
    for turn in range(3):
        squared = ((x[:, :, None, :] - book[None]) ** 2).sum(-1)
        code, error = squared.argmin(-1), squared.min(-1).sum(1)
        for p, k in np.ndindex(*book.shape[:2]) if turn < 2 else ():
            at = x[code[:, p] == k, p]
            if len(at):
                book[p, k] = at.sum(0) // len(at)
    digest = sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()
    totals = Counter()
    for (_, _, label), e in zip(rows, error):
        totals[label] += int(e)
    return {i: ("".join(f"{c:02x}" for c in cs), int(e), totals[label], digest) for (i, _, label), cs, e in zip(rows, code, error)}


def test_codes(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(0, 0.2, 32).round(2).astype(np.float32).tolist(), [None, 1, 2][i % 3]) for i in range(400)]
    rows += [(400 + i, rows[7][1], 1) for i in range(200)]
    odd = [(900, None, 1), (901, [None] + [0.1] * 31, 1), (902, [float("nan")] * 32, 2), (903, [float("inf")] * 32, 2)]
    table = spark.createDataFrame([(*r, "a", 1, 2) for r in rows + odd], SCHEMA)
    got = {r.id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in compress(table.repartition(3)).collect()}
    assert got == plain(rows)


def test_other_lengths_and_few_vectors(spark):
    rows = [(1, [0.5] * 16, 1), (2, [0.25] * 16, 1), (3, [1.0, 2.0, 3.0], 2), (None, [1e30] * 3, 2), (4, [], None)]
    got = {r.id: r for r in compress(spark.createDataFrame([(*r, "a", 1, 2) for r in rows], SCHEMA)).collect()}
    assert len(got) == 5 and all(r.error == 0 for r in got.values())
    assert got[1].code == "00" * 16 and got[2].code == "01" * 16 and got[None].code == "01" * 3 + "00" * 13
    assert compress(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bounds_never_keep_a_farther_entry():
    draw = np.random.default_rng(3)
    x = draw.integers(-60, 60, (500, 4)).astype(float)
    books = [draw.integers(-60, 60, (12, 4)).astype(float)]
    code, stamp, bound = np.zeros(500, np.uint8), np.full(500, -1, np.int8), np.zeros(500)
    scans = []
    for _ in range(6):
        squared = assign(x, books, code, stamp, bound)
        every = ((x[:, None] - books[-1]) ** 2).sum(-1)
        assert (code == every.argmin(1)).all() and (squared == every.min(1)).all()
        scans.append(int((stamp == len(books) - 1).sum()))
        books.append(books[-1] + draw.integers(-1, 2, (12, 4)))
    assert max(scans[1:]) < 500
