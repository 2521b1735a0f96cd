"""Quality rules and the quality classifier."""

from __future__ import annotations

import collections
import re
from math import comb

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import quality_classifier, quality_rules

from .rows import ODD, prose, table


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_plain_count(spark):
    texts = [*ODD, "a b c d e f a b c d e", "x y\nx y\n\nx y", "a b c d e a b c d e a b", prose(1, 300) + " # " + prose(1, 40)]
    found = quality_rules.measure(table(spark, texts)).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {i: brute_force(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("k, n, rate", [(0, 50, 0.1), (3, 200, 0.05), (9, 1000, 0.02), (40, 50, 0.1)])
def test_binomial_tail_is_exact(spark, k, n, rate):
    got = spark.range(1).select(quality_rules.binomial_tail(F.lit(k), F.lit(n), rate)).first()[0]
    exact = sum(comb(n, j) * rate**j * (1 - rate) ** (n - j) for j in range(k + 1))
    assert got == pytest.approx(exact if k < n * rate else 1.0, rel=1e-9)


def test_only_proven_rules_reject(spark):
    good, bad = [prose(i, 40) for i in range(900)], [prose(i, 40).replace(" ", "$$$ ") for i in range(100)]
    docs = table(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 900)) for i in range(1000)], "doc_id long, quality int")
    measured = quality_rules.measure(docs)

    def kept(labels, **options):
        cutoffs = quality_rules.choose_cutoffs(measured, labels, **options)
        return {r[0] for r in quality_rules.judge(measured, cutoffs).where("kept").select("doc.doc_id").collect()}

    assert kept(labels, false_rejection=0.05) == set(range(900))
    assert kept(labels.where("doc_id % 20 = 0"), false_rejection=0.05) == set(range(1000))  # too few labels to prove anything
    assert kept(labels.limit(0)) == set(range(1000))


def test_classifier_learns_and_scores_odd_texts(spark):
    texts = [prose(i, 60) if i % 2 else prose(i, 60).upper().replace(" ", "!! ") for i in range(240)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, i % 2 if i else None) for i in range(160)], "doc_id long, quality int")
    model = quality_classifier.fit(docs, labels)
    held_out = quality_classifier.score(docs.where("doc_id >= 160"), model).collect()
    assert sum((r.score >= 0.5) == bool(r.id % 2) for r in held_out) >= 78
    odd = quality_classifier.score(table(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert quality_classifier.score(docs.limit(0), model).count() == 0
    unlabelled = quality_classifier.fit(docs, labels.limit(0))
    assert {r.score for r in quality_classifier.score(docs, unlabelled).collect()} == {0.5}
