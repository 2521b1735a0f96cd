"""Removing passages that documents share, wherever they stand.

Texts are cut into short units: at line ends, and within a line after words that a hash
picks, about one in four. As the words themselves decide, a passage is cut the same way
wherever it was pasted, also in the middle of a line. Units are compared in lower case and
without punctuation.

What must repeat is a stretch: neighbouring units that together have `min_words` words. Each unit
starts one. Of equal stretches in the whole corpus the first by document id and place stays;
later ones are removed, joined where they touch or overlap. Units that were seen before, but never
in this sequence, are no repeat.

Places are in characters of the original text, from the first to the last word of a passage,
end exclusive.

Odd input: null and empty texts have no units. Documents with a null id are left out, since
neither they nor their passages could be named. Repeated rows of one id count as one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from .byte_text import blocks, chained, runs
from .common import stored

#: A stretch's first unit and word, its end in units and words, its characters, and a digest of its words.
STRETCHES = "doc_id long, at int, until int, word int, past int, start long, end long, digest long"
LOWER = np.array([c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 0 for c in range(256)], np.uint8)


def _stretches(batches: Iterator[pa.RecordBatch], every: int, min_words: int) -> Iterator[pa.RecordBatch]:
    for keys, data, offsets in blocks(batches):
        low = LOWER[data]
        starts, ends = runs(low > 0, offsets)
        if not len(starts):
            continue
        size = ends - starts
        words = chained(low[low > 0], np.cumsum(size) - size, size)
        text = np.searchsorted(offsets, starts, "right") - 1
        lines = np.cumsum(data == 10)[starts]
        closes = (words >> np.uint64(20)) % np.uint64(every) == 0
        closes[:-1] |= (text[1:] != text[:-1]) | (lines[1:] != lines[:-1])
        closes[-1] = True
        last = np.flatnonzero(closes)
        first = np.concatenate([[0], last[:-1] + 1])
        count = last - first + 1
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        of = text[first]
        before = np.searchsorted(of, np.arange(len(offsets)))
        base = chars[offsets[of]]
        edges = np.concatenate([[0], np.cumsum(count)])  # words before each unit
        until = np.searchsorted(edges, edges[:-1] + min_words)  # the units up to here have enough words
        at = np.flatnonzero(until <= np.append(before[1:], len(of))[of])
        until, of = until[at], of[at]
        if not len(at):
            continue
        units = until - at
        places = np.repeat(at - (np.cumsum(units) - units), units) + np.arange(int(units.sum()))
        digest = chained(chained(words, first, count)[places], np.cumsum(units) - units, units)
        word = edges[before[of]]
        small = lambda x: pa.array(x.astype(np.int32))
        yield pa.RecordBatch.from_arrays([
            keys.take(pa.array(of)), small(at - before[of]), small(until - before[of]), small(edges[at] - word), small(edges[until] - word),
            pa.array(chars[starts[first[at]]] - base[at]), pa.array(chars[ends[last[until - 1]]] - base[at]), pa.array(digest.view(np.int64)),
        ], [c.split()[0] for c in STRETCHES.split(", ")])


def repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", min_words: int = 25, every: int = 4) -> DataFrame:
    """Passages to remove: doc_id, start, end, words, and `kept_in`, the document that keeps the first stretch."""
    rows = docs.where(docs[key].isNotNull()).select(docs[key].cast("long"), docs[text].cast("string"))
    found = rows.mapInArrow(lambda batches: _stretches(batches, every, min_words), STRETCHES)
    first = stored(
        found.groupBy("digest").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("digest", F.col("first.doc_id").alias("kept_in"), F.col("first.at").alias("kept_at")), "repeated-stretches")
    # In its own document, what overlaps the stretch that stays is no repeat of it.
    later = found.join(first, "digest").where("doc_id <> kept_in or at >= kept_at + until - at").drop("digest", "kept_at")
    in_order = Window.partitionBy("doc_id").orderBy("at")
    apart = F.coalesce(F.col("at") > F.max("until").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    passage = F.sum(F.col("apart").cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        later.withColumn("apart", apart).withColumn("passage", passage).groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), (F.max("past") - F.min("word")).cast("long").alias("words"),
             F.min_by("kept_in", "at").alias("kept_in"))
        .drop("passage")
    )


def without(text: Column, passages: Column) -> Column:
    """Each text without its `passages`, an array of structs with start and end."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_cut(t, s) for t, s in zip(texts, spans)], dtype=object)

    return cut(text, passages)


def _cut(text: str | None, spans) -> str | None:
    if text is None or spans is None:
        return text
    out, past = [], 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        out.append(text[past:max(start, past)])
        past = max(past, end)
    return "".join([*out, text[past:]])


def remove_repeats(docs: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """`docs` with repeated passages cut out of `text`; all rows and other columns stay."""
    found = repeated_passages(docs, text, key, **options)
    spans = found.groupBy(F.col("doc_id").alias("_cut_id")).agg(F.collect_list(F.struct("start", "end")).alias("_cut_spans"))
    joined = docs.join(spans, docs[key] == F.col("_cut_id"), "left")
    return joined.select(*[without(docs[c], F.col("_cut_spans")).alias(c) if c == text else docs[c] for c in docs.columns])
