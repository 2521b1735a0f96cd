"""Which documents packing puts together, against BM25 worked out over all pairs."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np

from ledgerlens.llm import packing

from .rows import ODD, prose, table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def related(texts):
    """BM25 of every text as a query of its different words against every other."""
    words = [t.split() for t in texts]
    spread = Counter(w for t in words for w in set(t))
    mean = sum(map(len, words)) / len(words)
    held = {w: np.array([w in t for t in map(set, words)]) for w in spread}
    score = np.zeros((len(texts), len(texts)))
    for j, own in enumerate(words):
        for w, n in Counter(own).items():
            weight = math.log1p((len(texts) - spread[w] + 0.5) / (spread[w] + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(own) / mean))
            score[:, j] += weight * held[w]
    np.fill_diagonal(score, 0)
    return score


def topical(topics, each, words=60):
    """Made-up texts: half common words, half from the small vocabulary of a topic."""
    draw = random.Random(4)
    common = prose(0, 300).split()
    own = [prose(t + 1, 25).split() for t in range(topics)]
    return [" ".join(draw.choice(own[i % topics] if draw.random() < 0.5 else common) for _ in range(words)) for i in range(topics * each)]


def test_neighbours_equal_plain_bm25():
    texts = topical(6, 8)
    terms = packing.Terms([t.encode() for t in texts])
    spread = np.append(np.bincount(terms.words, minlength=packing.BUCKETS), [len(texts), terms.length.sum()])
    found, score = packing.Related(terms, terms.weights(spread).astype(np.float32)), related(texts)
    free = np.ones(len(texts), bool)
    for seed in range(len(texts)):
        free[seed] = False
        best = found.neighbours(seed, free, 5)
        np.testing.assert_allclose(score[seed, best], np.sort(score[seed])[::-1][:5], rtol=1e-4)
        free[seed] = True


def test_best_neighbours_share_a_sequence(spark):
    texts = topical(20, 40)
    best = related(texts).argmax(axis=1)
    rows = packing.pack(table(spark, texts).repartition(8), PATH, window=2048).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.doc_id, set()).add(r.sequence_id)
    together = np.mean([bool(sequences[i] & sequences[j]) for i, j in enumerate(best)])
    assert together > 0.3, together  # a sequence holds a quarter of a topic; in an order without meaning it would be a seventieth


def test_words_with_marks_give_the_tokenizers_ids():
    texts = ["12 m² and x½,", "é”, aⅷ!", "İ! Å. ß?", "can't!' 'tis''", "word, word. word!?", "", " \x1c a\x00, "]
    tokens = packing.WordTokens(PATH)
    found = tokens.documents([t.encode() for t in texts], 2)
    assert [np.frombuffer(ids, np.uint32).tolist() for ids in found] == [
        [*tokens.tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in texts]
    assert b"word" in tokens.known and b"word," not in tokens.known  # found once, whatever follows it


def test_words_are_cut_alike_in_slices(monkeypatch):
    texts = [(t or "").encode() for t in [*ODD, *topical(2, 20), "x" * 5000]]
    whole = packing.word_buckets(texts)
    monkeypatch.setattr(packing, "SLICE", 100)
    for a, b in zip(whole, packing.word_buckets(texts)):
        assert (a == b).all()


def test_freed_memory_goes_back_to_the_system():
    def held():
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") >> 20

    blocks = [np.ones(12_000) for _ in range(2000)]  # about 190 MB
    full, last = held(), blocks[-1]  # the last one keeps the rest from being given back by itself
    del blocks
    packing.release_memory()
    assert full - held() > 100 and last.all()
