"""Texts as arrays of bytes, so that numpy can treat many of them at once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: An odd number of 64 bits: products with it spread low bits upwards.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


class Block(NamedTuple):
    """Texts in a row: their keys, all their UTF-8 bytes, and where each text starts and the last ends."""

    keys: pa.Array
    data: np.ndarray
    offsets: np.ndarray


def blocks(batches: Iterator[pa.RecordBatch], size: int = 2 << 20) -> Iterator[Block]:
    """Blocks of about `size` bytes from batches of (key, text); a null text is empty, a longer text whole."""
    for batch in batches:
        texts = batch.column(1).fill_null("").cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
            at = offsets[first:last + 1]
            yield Block(batch.column(0).slice(first, last - first), data[at[0]:at[-1]], at - at[0])
            first = last


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of true bytes; a run ends where its text does."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.zeros(len(inside) + 1, bool)
    cut[offsets] = True
    padded = np.concatenate([[False], inside, [False]])
    starts = np.flatnonzero(padded[1:-1] & (~padded[:-2] | cut[:-1]))
    ends = np.flatnonzero(padded[1:-1] & (~padded[2:] | cut[1:])) + 1
    return starts, ends


def chained(values: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of `values`, given their first places and lengths, none empty."""
    if not len(first):
        return np.zeros(0, np.uint64)
    place = np.arange(len(values)) - np.repeat(first, count)
    powers = np.cumprod(np.full(int(count.max()) + 1, SPREAD, np.uint64))
    return mixed(np.add.reduceat((values.astype(np.uint64) + np.uint64(1)) * powers[place], first))


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes whose every bit depends on all bits of `x`."""
    x = (x ^ (x >> np.uint64(32))) * SPREAD
    x = (x ^ (x >> np.uint64(29))) * SPREAD
    return x ^ (x >> np.uint64(32))
