"""A text quality classifier on learned subword embeddings.

A document is the average of the vectors of its words, its pairs of neighbouring words and
its character sequences of three to five; each is hashed to a row of one table of vectors.
A softmax layer turns the average into the chance of good quality. Vectors and layer are
trained together by stochastic gradient descent in numpy, on a bounded sample of labelled
documents. As both steps are linear up to the softmax, a trained model needs one number
per row of the table to score a text.

Word pairs that repeat one word share a row, since that says more than which word it is.

Odd input: a null or empty text has no features and gets the chance that the layer gives to
none. Documents whose label is null or missing aren't learned from. With labels of one
kind, or none, every text scores the share of good labels (0.5 without labels).
Repeated rows are scored row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_text import Block, blocks, chained, mixed, runs
from .common import stored

BITS = 16
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def features(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The table rows of a block's features, kind by kind, with the text that each belongs to."""
    keys, data, offsets = block
    text = np.repeat(np.arange(len(keys), dtype=np.int32), np.diff(offsets))
    space = SPACE[data]
    letters = np.where(space, 32, data).astype(np.uint32)
    ends = offsets[1:][text]
    for size in (3, 4, 5):
        n = max(len(data) - size + 1, 0)
        hashed = np.full(n, size, np.uint32)
        whole = np.arange(size, n + size) <= ends[:n]
        for i in range(size):
            hashed = hashed * np.uint32(0x01000193) ^ letters[i:n + i]
            if 0 < i < size - 1:
                whole &= ~space[i:n + i]
        yield (hashed[whole] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS), text[:n][whole]
    starts, stops = runs(~space, offsets)
    size = stops - starts
    words = chained(data[~space], np.cumsum(size) - size, size)
    shift = np.uint64(64 - BITS)
    yield words >> shift, text[starts]
    pair = mixed(words[:-1] * np.uint64(3) + words[1:])
    pair[words[:-1] == words[1:]] = 0
    near = text[starts[:-1]] == text[starts[1:]]
    yield (pair >> shift)[near], text[starts[:-1]][near]


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a text has each table row: at most 2^BITS pairs, however long it is."""
    for block in blocks(batches, 1 << 18):
        rows, texts = (np.concatenate(x) for x in zip(*features(block)))
        pairs, times = np.unique((texts.astype(np.int64) << BITS) + rows.astype(np.int64), return_counts=True)
        cut = np.searchsorted(pairs >> BITS, np.arange(len(block.keys) + 1))
        rows = (pairs & ((1 << BITS) - 1)).astype(np.uint16)
        yield pa.RecordBatch.from_arrays([
            block.keys, *[pa.array([x[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary()) for x in (rows, times.astype(np.float32))],
        ], ["good", "rows", "times"])


class Model:
    """`weights` per table row and `bias`: the log odds of good quality are their mean over a text's features, plus the bias."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias


def train(good: np.ndarray, rows: list[np.ndarray], times: list[np.ndarray], dimensions: int = 8, steps: int = 1200,
          batch: int = 32, rate: float = 20.0, seed: int = 5) -> Model:
    """Learns from documents given as histograms over table rows, and whether each is good."""
    share = float(np.clip(good.mean(), 1e-3, 1 - 1e-3)) if len(good) else 0.5
    if not len(good) or good.min() == good.max():
        return Model(np.zeros(1 << BITS, np.float32), float(np.log(share / (1 - share))))
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1, 1, (1 << BITS, dimensions)).astype(np.float32) / dimensions
    layer = np.zeros((dimensions, 2), np.float32)
    bias = np.log([1 - share, share]).astype(np.float32)
    step = 0
    while step < steps:
        order = draw.permutation(len(good))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            x = np.zeros((len(chosen), 1 << BITS), np.float32)
            for i, d in enumerate(chosen):
                x[i, rows[d]] = times[d] / max(times[d].sum(), 1)
            mean = x @ vectors
            logits = mean @ layer + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), good[chosen].astype(int)] -= 1
            error *= rate * max(1 - step / steps, 0) / len(chosen)
            slope = error @ layer.T
            layer -= mean.T @ error
            bias -= error.sum(axis=0) / rate
            vectors -= x.T @ slope
            step += 1
    return Model(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", sample_docs: int = 3000) -> Model:
    """A model from at most `sample_docs` labelled documents, picked by a hash of their ids; their whole texts count."""
    picked = stored(
        labels.where("quality in (0, 1)").select(labels[key].alias("labelled"), F.col("quality").cast("long").alias("good"))
        .orderBy(F.xxhash64("labelled"), "labelled").limit(sample_docs), "classifier-sample")
    texts = docs.join(picked, docs[key] == F.col("labelled")).select("good", docs[text].cast("string"))
    sample = texts.mapInArrow(_histograms, "good long, rows binary, times binary").toPandas()
    return train(sample["good"].to_numpy(np.int64), [np.frombuffer(r, np.uint16) for r in sample["rows"]],
                 [np.frombuffer(t, np.float32) for t in sample["times"]])


def score(docs: DataFrame, model: Model, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row of `docs`: its id and the chance, from 0 to 1, that its text is good."""
    weights, bias = model.weights, model.bias

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, 1 << 20):
            total, count = np.zeros(len(block.keys)), np.zeros(len(block.keys))
            for rows, texts in features(block):
                total += np.bincount(texts, weights[rows], len(total))
                count += np.bincount(texts, minlength=len(total))
            odds = np.clip(total / np.maximum(count, 1) + bias, -500, 500)
            yield pa.RecordBatch.from_arrays([block.keys, pa.array(1 / (1 + np.exp(-odds)))], ["id", "score"])

    return docs.select(docs[key].cast("long"), docs[text].cast("string")).mapInArrow(scored, "id long, score double")
