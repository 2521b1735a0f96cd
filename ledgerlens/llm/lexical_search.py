"""Ranking documents for search items by the words that they share, without an index.

All terms of the items go into one Aho-Corasick automaton, which every task gets by broadcast.
A term stands in it between two spaces, so that it only matches whole words of a text in which
all that parts words has become a space. One scan counts how many documents hold each term,
a second scores every document: each term found leads to the items that hold it. A task keeps
its best documents for each item, and of these the best of all remain.

Scores are whole numbers. A rare term has a high weight; repeats count less and less, and the
less the longer the document is compared with the mean.

Items are searched in blocks of at most `block_terms` different terms and `block_items` items,
so neither the driver nor a task ever holds more of them, however many there are.

Odd input: null and empty texts hold no terms; such an item finds nothing. Repeated rows count
as documents, or items, of their own. Documents without an id come last among equal scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of terms: letters in lower case, digits and all beyond ASCII; any other byte parts terms.
TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: In counts by term, these stand for the documents with any term and for all their terms.
DOCUMENTS, LENGTH = -1, -2
CELLS = 2_000_000
FOUND = "item int, item_id long, doc_id long, score long"


def terms_of(text: str | None) -> list[str]:
    """The terms of a text in order, as strings of their UTF-8 bytes."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERMS).decode("latin-1").split(" ")


def item_blocks(items: DataFrame, block_terms: int, block_items: int) -> Iterator[tuple[int, list[int | None], list[list[int]], list[str]]]:
    """Blocks of items: the number of the first, their ids, the places of their terms, and these terms."""
    first, ids, places, terms = 0, [], [], {}
    for number, (item, text) in enumerate(items.toLocalIterator()):
        own = set(terms_of(text)) - {""}
        if ids and (len(terms.keys() | own) > block_terms or len(ids) >= block_items):
            yield first, ids, places, list(terms)
            first, ids, places, terms = number, [], [], {}
        ids.append(item)
        places.append([terms.setdefault(t, len(terms)) for t in sorted(own)])
    if ids:
        yield first, ids, places, list(terms)


def _matcher(terms: list[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for place, term in enumerate(terms):
        found.add_word(f" {term} ", place)
    found.make_automaton()
    return found


def _scan(batches: Iterator[pa.RecordBatch], terms: list[str], rows: int) -> Iterator[tuple]:
    """Per block of documents: their ids, all terms of each, and (document, term, times) for the terms looked for."""
    matcher = _matcher(terms)
    for whole in batches:
        for at in range(0, len(whole), rows):
            batch = whole.slice(at, rows)
            sizes, hits, counts = [], [], []
            for text in batch.column(1).cast(pa.large_binary()):
                line = (text.as_py() or b"").translate(TERMS)
                sizes.append(len(line.split()))
                before = len(hits)
                if terms:
                    hits += [place for _, place in matcher.iter(f" {line.decode('latin-1')} ")]
                counts.append(len(hits) - before)
            width = max(len(terms), 1)
            pairs = np.sort(np.repeat(np.arange(len(counts)) * width, counts) + np.array(hits, np.int64))
            new = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])) if len(pairs) else np.zeros(0, np.int64)
            doc, term = np.divmod(pairs[new], width)
            yield batch.column(0), sizes, doc, term, np.diff(np.concatenate([new, [len(pairs)]]))


def _best(item: np.ndarray, score: np.ndarray, unnamed: np.ndarray, doc: np.ndarray, top: int) -> np.ndarray:
    """Places of the `top` best documents of each item."""
    order = np.lexsort((doc, unnamed, -score, item))
    start = np.searchsorted(item[order], item[order])
    return order[np.arange(len(order)) - start < top]


def rank(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id", item_text: str = "text", item_key: str = "item_id",
         top: int = 50, block_terms: int = 100_000, block_items: int = 2_000) -> DataFrame:
    """The `top` best documents of each item: item_id, rank from 1, doc_id, score."""
    spark = docs.sparkSession
    rows = docs.select(docs[key].cast("long"), docs[text].cast("string"))
    out = spark.createDataFrame([], FOUND)
    for first, ids, places, terms in item_blocks(items.select(items[item_key].cast("long"), items[item_text].cast("string")), block_terms, block_items):
        out = out.union(_search(rows, first, ids, places, terms, top))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    part = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
    best = out.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= top)
    return best.select("item_id", "rank", "doc_id", "score")


def _search(rows: DataFrame, first: int, ids: list[int | None], places: list[list[int]], terms: list[str], top: int) -> DataFrame:
    """The best documents of every task for each item of a block: see FOUND."""
    spark = rows.sparkSession
    sent = spark.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spread, documents, length = np.zeros(len(sent.value), np.int64), 0, 0
        for _, sizes, _, term, _ in _scan(batches, sent.value, 1024):
            spread += np.bincount(term, minlength=len(spread))
            documents += sum(map(bool, sizes))
            length += sum(sizes)
        held = np.flatnonzero(spread)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([held, [DOCUMENTS, LENGTH]]).astype(np.int32)),
            pa.array(np.concatenate([spread[held], [documents, length]]).astype(np.int64))], ["term", "n"])

    counts = dict(rows.mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n")).collect())
    documents, length = counts.get(DOCUMENTS, 0), counts.get(LENGTH, 0)
    weight = [math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(terms))]
    holders = [[] for _ in terms]
    for item, own in enumerate(places):
        for t in own:
            holders[t].append(item)
    guide = spark.sparkContext.broadcast((np.array(weight, np.int64), np.cumsum([0, *map(len, holders)]),
                                          np.array([i for h in holders for i in h], np.int64), ids))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, starts, items, ids = guide.value
        n = len(ids)
        kept = [np.zeros(0, t) for t in (np.int64, np.int64, bool, np.int64)]
        for keys, sizes, doc, term, times in _scan(batches, sent.value, max(CELLS // n, 1)):
            long = np.array([50 + 50 * s * documents // length if length else 50 for s in sizes], np.int64)
            worth = weight[term] * (1_000_000_000 * times // (1000 * times + 20 * long[doc]))
            many = starts[term + 1] - starts[term]
            to = items[np.repeat(starts[term] - (np.cumsum(many) - many), many) + np.arange(int(many.sum()))]
            # Sums of whole numbers below 2 ** 53, so adding them as doubles is exact.
            table = np.bincount(np.repeat(doc, many) * n + to, np.repeat(worth, many), len(sizes) * n).reshape(-1, n)
            least = np.partition(table, len(table) - top, axis=0)[len(table) - top] if len(table) > top else np.zeros(n)
            at, item = np.nonzero((table >= least) & (table > 0))
            unnamed = np.asarray(keys.is_null().to_numpy(zero_copy_only=False), bool)
            named = keys.fill_null(0).to_numpy()
            new = (item, table[at, item].astype(np.int64), unnamed[at], named[at])
            kept = [np.concatenate(x) for x in zip(kept, new)]
            best = _best(*kept, top)
            kept = [x[best] for x in kept]
        item, worth, unnamed, doc = kept
        yield pa.RecordBatch.from_arrays([
            pa.array((item + first).astype(np.int32)), pa.array([ids[i] for i in item], pa.int64()), pa.array(doc, mask=unnamed), pa.array(worth)],
            ["item", "item_id", "doc_id", "score"])

    return rows.mapInArrow(score, FOUND)
