"""Order-free comparison of result rows with a tolerance for floating-point sums."""

from __future__ import annotations

import datetime as dt
import math


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def same_values(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, dt.datetime) or isinstance(b, dt.datetime):
        return a == b
    return a == b


def sorted_rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(actual, expected):
    """Equal as multisets of rows, comparing floats with a relative tolerance."""
    got, want = sorted_rows(actual), sorted_rows(expected)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        for x, y in zip(g, w):
            assert same_values(x, y), (g, w)
