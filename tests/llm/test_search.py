"""Ranked lexical search against scores worked out one by one."""

from __future__ import annotations

import math
import re
from collections import Counter

from ledgerlens.llm.lexical_search import rank

from .rows import ODD, prose, table

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOW = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return [t.translate(LOW) for t in TERM.findall(text or "")]


def expected(docs, items, top):
    words = [terms(t) for _, t in docs]
    n, length = sum(map(bool, words)), sum(map(len, words))
    spread = Counter(t for w in words for t in set(w))
    out = []
    for item, text in items:
        found = []
        for (doc, _), own in zip(docs, words):
            times, mean = Counter(own), 50 + 50 * len(own) * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * spread[t] + 1))) * (10 ** 9 * times[t] // (1000 * times[t] + 20 * mean))
                        for t in set(terms(text)) if times[t])
            if score:
                found.append((-score, doc is None, doc or 0))
        out += [(item, i + 1, None if unnamed else doc, -score) for i, (score, unnamed, doc) in enumerate(sorted(found)[:top])]
    return sorted(out, key=str)


def test_ranks(spark):
    texts = [*ODD, *(prose(i % 40, 5 + i % 30) for i in range(120)), "Straße STRASSE straße", "it's it s", prose(1, 30000)]
    docs = [*enumerate(texts), (None, texts[20]), (5, texts[21])]
    items = [(1, prose(1, 12)), (2, None), (3, "STRASSE s word É é"), (4, prose(2, 3)), (5, "")]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for options in ({}, {"block_terms": 5, "block_items": 1}):
        got = [tuple(r) for r in rank(*frames, top=10, **options).collect()]
        assert sorted(got, key=str) == expected(docs, items, 10)


def test_empty(spark):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert rank(table(spark, []), items).count() == 0
    assert rank(table(spark, ["word"]), items.limit(0)).count() == 0
