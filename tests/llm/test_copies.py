"""Near copies, connected components, shared passages and vector links."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerlens.llm import repeated_passages, simhash, vector_links
from ledgerlens.llm.components import components

from .rows import ODD, prose, table


def smallest_reachable(nodes, links):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


@pytest.mark.parametrize("links", [
    [], [(1, 1)], [(i, i + 1) for i in range(40)], [(50, i) for i in range(50)],
    [(random.Random(i).randrange(60), random.Random(i + 99).randrange(60)) for i in range(45)],
])
def test_components_of_chains_stars_and_random_links(spark, links):
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {n for link in links for n in link}
    assert {r.node: r.component for r in found} == {n: c for n, c in smallest_reachable(nodes, links).items() if n != c}


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_links_join_all_prints_within_distance(spark, distance):
    draw = random.Random(4)
    prints = {draw.getrandbits(64) for _ in range(60)}
    centre = draw.getrandbits(64)
    prints |= {centre ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64)) for _ in range(150)}  # a crowded family
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = spark.createDataFrame(list(enumerate(signed)), "id long, print long")
    links = [(r.a, r.b) for r in simhash.close_pairs(rows, distance).collect()]
    exact = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= distance]
    assert smallest_reachable(range(len(prints)), links) == smallest_reachable(range(len(prints)), exact)


def test_near_copies_of_texts(spark):
    long = prose(1, 4000)
    texts = [*ODD, long, long.upper(), long + " end", prose(2, 4000)]
    found = {r.id: r.component_id for r in simhash.near_copies(table(spark, texts)).collect()}
    assert [found[i] for i in range(11)] == [0, 0, 0, 3, 3, 5, 6, 7, 7, 7, 10]
    assert simhash.near_copies(table(spark, texts).limit(0)).count() == 0


def test_shared_passage_is_cut_from_later_texts_only(spark):
    passage = prose(5, 60)
    texts = [*ODD, f"{prose(6, 30)} {passage} {prose(7, 30)}", prose(8, 200), f"{prose(9, 25)} {passage.upper()}\n{prose(10, 25)}"]
    docs = table(spark, texts)
    found = [r for r in repeated_passages.repeated_passages(docs).collect() if r.doc_id >= len(ODD)]
    assert [(r.doc_id, r.kept_in) for r in found] == [(9, 7)]
    assert texts[9][found[0].start:found[0].end].lower() in passage
    cleaned = {r.doc_id: r.text for r in repeated_passages.remove_repeats(docs).collect()}
    assert cleaned[9] == texts[9][:found[0].start] + texts[9][found[0].end:]
    assert all(cleaned[i] == texts[i] for i in (0, 1, 2, 3, 4, 6, 7, 8)) and len(cleaned) == len(texts)
    assert repeated_passages.repeated_passages(docs.limit(0)).count() == 0


def test_lines_seen_apart_are_no_repeated_passage(spark):
    lines = [prose(i, 5) for i in range(8)]
    found = repeated_passages.repeated_passages(table(spark, [*lines, "\n".join(lines), "\n".join([prose(50, 9), *lines])])).collect()
    assert [(r.doc_id, r.kept_in, r.words) for r in found] == [(9, 8, 40)]


def test_repeats_within_a_text_leave_the_first(spark):
    found = repeated_passages.repeated_passages(table(spark, ["word " * 1000])).collect()
    assert [r.words for r in found] == [1000 - found[0].start // 5] and 25 <= found[0].start // 5 < 40


def test_passages_match_a_plain_search(spark):
    draw = random.Random(9)
    shared = [prose(100 + i, 60) for i in range(6)]
    texts = [" ".join([prose(i, draw.randint(5, 60)), draw.choice(shared), prose(500 + i, 30)]) for i in range(60)]
    found = {r.doc_id: r for r in repeated_passages.repeated_passages(table(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        passage = next(p for p in shared if p in text)
        assert (i in found) == (passage in seen)
        if i in found:
            assert found[i].words >= 25 and text[found[i].start:found[i].end] in passage
        seen.add(passage)


def test_equal_vectors_and_other_lengths(spark):
    draw = np.random.default_rng(4)
    rows = [(i, draw.standard_normal(8).tolist(), 1) for i in range(30)]
    rows += [(100 + i, rows[0][1], 1) for i in range(3000)] + [(5000, [1.0, 2.0, 3.0, 4.0], 1), (5001, [2.0, 4.0, 6.0, 8.0], 1), (None, rows[1][1], 1), (1, rows[1][1], 1)]
    found = vector_links.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    by_id = {r.id: r for r in found}
    assert len(found) == len(rows) and by_id[0].n_links == 3000 and by_id[3099].component_id == 0
    assert (by_id[5000].n_links, by_id[5001].component_id) == (1, 5000)
    assert by_id[1].n_links == 2 and by_id[None].component_id == 1
    assert vector_links.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((40, 16))
    vectors = np.concatenate([centres, centres[:20] + 0.05 * draw.standard_normal((20, 16)),
                              centres[0] + 0.02 * draw.standard_normal((300, 16))])  # one crowded direction
    labels = draw.integers(0, 2, len(vectors))
    labels[-300:] = 1
    rows = [(i, v.tolist(), int(k), "x") for i, (v, k) in enumerate(zip(vectors, labels))]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0]]
    rows += [(1000 + i, v, 1, "x") for i, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None, "x")]
    found = {r.id: r for r in vector_links.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, id string")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.93) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(close, False)
    got = np.array([found[i].n_links for i in range(len(vectors))])
    assert (got <= close.sum(axis=1)).all() and got.sum() >= 0.98 * close.sum()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in [*range(1000, 1007), 2000])
