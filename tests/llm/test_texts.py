"""Personal data, licences, archives, mixing and packing."""

from __future__ import annotations

import collections
import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import licenses, mixing, packing, personal_data, warc

from .rows import ODD, prose, table


# The addresses and numbers below are made up for the tests.
@pytest.mark.parametrize("text, expected", [
    ("mail a.b@c-d.org, or x@y", [("email", 5, 16, False)]),
    ("a@b.com@c.org", [("email", 0, 7, False)]),
    ("1.2.3.4 and 1.2.3.999", [("ip", 0, 7, False)]),
    ("card 4111-1111 1111 1111.", [("card", 5, 24, False)]),
    ("call +1 (555) 010-9999 now", [("phone", 5, 22, False)]),
    ("jane (at) host dot com", [("email", 0, 22, True)]),
    ("jane [ @ ] example.com", [("email", 0, 22, True)]),
    ("jane { at } example.com", [("email", 0, 23, True)]),
    ("jane (  at) example.com", [("email", 0, 23, True)]),
    ("write jane at host dot com today", [("email", 6, 26, True)]),
    ("jаne@host.com", [("email", 0, 13, True), ("email", 2, 13, False)]),  # the second letter is Cyrillic; the plain find stays
    ("jane@mail.example dot com", [("email", 0, 17, False), ("email", 0, 25, True)]),
    ("сору@host.com", [("email", 0, 13, True)]),  # all four letters are Cyrillic
    ("plus one five five five oh one oh nine nine nine nine", [("phone", 0, 53, True)]),
    ("one nine two dot one six eight dot one dot one", [("ip", 0, 46, True)]),
    ("anna at firma dot it", [("email", 0, 20, True)]),
    ("write anna at mail dot firma dot nl now", [("email", 6, 35, True)]),
    ("he looked at the dot on the i", []),
    ("look at the dot in the middle", []),
])
def test_finds_plain_and_disguised_identifiers(text, expected):
    assert personal_data.find_spans(text) == expected


@pytest.mark.parametrize("text", ["jаne@host.com", "jane@mail.example dot com"])
def test_blanking_leaves_no_part_of_a_half_disguised_address(text):
    assert personal_data._redact(f"to {text}, now") == "to [email], now"


def test_personal_data_columns_keep_odd_texts(spark):
    docs = table(spark, [*ODD, "I am a@b.com"])
    rows = docs.select("text", personal_data.redacted(F.col("text")).alias("out"), personal_data.spans(F.col("text")).alias("found")).collect()
    assert [r.out for r in rows] == [*ODD, "I am [email]"]
    assert [len(r.found) for r in rows] == [0] * len(ODD) + [1]


@pytest.mark.parametrize("expression, score, names", [
    ("MIT", 0.9, {"mit"}), ("GPL-3.0-or-later OR MIT", 0.9, {"gpl", "mit"}), ("(MIT OR GPL-2.0) AND AGPL-3.0", 0.2, {"mit", "gpl", "agpl"}),
    ("GPL-2.0 WITH Classpath-exception-2.0", 0.4, {"gpl"}), ("MIT OR GPL-2.0 AND Foo", 0.9, {"mit", "gpl"}), (")) AND (", 0.0, set()), ("", 0.0, set()),
])
def test_licence_expressions(expression, score, names):
    got = licenses.evaluate(expression)
    assert got == (pytest.approx(score), names)


def test_licence_scan(spark):
    texts = [*ODD, "The Apache-License, and the MIT license. (apache LICENSE)", "# SPDX-License-Identifier: MPL-2.0\ncode"]
    rows = {r.doc_id: tuple(r)[1:] for r in licenses.find_licenses(table(spark, texts)).collect()}
    assert rows[7] == (9, 3, 1, 7, "apache,mit", "apache,mit", 0.9)
    assert rows[8] == (7, 0, None, None, "", "mpl", 0.6)
    assert all(rows[i][1:] == (0, None, None, "", "", 0.0) for i in range(7))


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a.org/x y", "<p>one</p>"), (2, None, None), (3, "http://b", "same\r\n\r\nWARC/1.1"), (9, "http://c", "same\r\n\r\nWARC/1.1"), (5, "http://d", "é" * 9000), (5, "http://d", "é" * 9000), (None, "u", "h")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/out", file_records=4)
    rows = warc.captures(warc.read_records(spark, f"{scratch}/out")).collect()
    of = lambda r: bytes(r.metadata.payload).decode().strip().removeprefix("page-id:").strip()
    by_page = {of(r): r for r in rows}
    assert sorted(map(of, rows)) == ["", "1", "2", "3", "5", "5", "9"]  # every row comes back, also one without an id
    assert {(r.response.type, r.response.payload_bytes) for r in rows if of(r) == "5"} == {("response", 18000), ("revisit", 0)}
    assert bytes(by_page["9"].response.payload).decode() == "same\r\n\r\nWARC/1.1" and by_page["9"].response.type == "response"
    assert by_page["3"].response.type == "revisit" and by_page["3"].response.refers_to == by_page["9"].response.id
    assert by_page["3"].response.payload_digest == by_page["9"].response.payload_digest
    assert by_page["2"].response.payload_bytes == 0 and bytes(by_page[""].response.payload) == b"h"
    assert by_page["1"].request.uri == "http://a.org/x%20y"


def test_archives_of_no_pages(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/out")
    assert warc.captures(warc.read_records(spark, f"{scratch}/out")).count() == 0


# Addresses made up for the test.
@pytest.mark.parametrize("text", ["\u043c\u043e\u0441\u043a\u0432\u0430@host.com", "josé@host.com"])
def test_addresses_in_other_letters_are_found_whole(text):
    assert personal_data.find_spans(text)[0] == ("email", 0, len(text), True)


def test_letters_without_a_latin_twin_part_digits():
    assert not [s for s in personal_data.find_spans("4111\u043c1111\u043c1111\u043c1111") if s[0] == "card"]  # made up


@pytest.mark.parametrize("text", [
    "é" + " " * 3_000_000 + "x at y", "see a.b@c.org é " * 60_000, "under the mit license " * 60_000, "( at ) é " * 60_000,
    "SPDX-License-Identifier: MIT\n" * 40_000,
])
def test_time_grows_with_the_text(text):
    began = time.monotonic()
    personal_data.find_spans(text)
    licenses.scan(text, licenses._automaton())
    assert time.monotonic() - began < 30


def test_mix_meets_weights_without_losing_documents(spark):
    docs = table(spark, [prose(i, 50) for i in range(600)], "big").union(table(spark, [prose(i, 50) for i in range(100)], "small"))
    docs = docs.union(table(spark, [prose(1, 50)] * 100, None)).union(table(spark, [None, ""], "empty"))
    planned = mixing.plan(docs, max_repeats=2.0)
    repeats = {r.source: r.repeats for r in planned.collect()}
    assert repeats["big"] == 1.0 and 1.9 < repeats["small"] <= 2.0 and repeats["empty"] == 1.0
    rows = mixing.mix(docs, planned).select("source", "doc.doc_id", "epoch", "slot").collect()
    uses = collections.Counter(r.source for r in rows)
    assert uses["big"] == 600 and abs(uses["small"] - 100 * repeats["small"]) < 8 and uses["empty"] == 2 and uses[None] > 150
    assert len({(r.source, r.doc_id) for r in rows}) == 802 and all(0 <= r.slot <= 1 for r in rows)
    limited = mixing.plan(docs, max_repeats=None, budget=10000.0)
    assert abs(mixing.mix(docs, limited).count() - 200) < 12
    assert mixing.mix(docs.limit(0), mixing.plan(docs.limit(0))).count() == 0


def test_packing_holds_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, "Don't STOP's", "H̱ T̈ İstanbul ΣΣ", "a\x1fb <|endoftext|>x", "日本語 12a3 4.5!'s", *[prose(i, 700) for i in range(30)]]
    rows = packing.pack(table(spark, texts), path, shard_bytes=50000).collect()
    exact = Tokenizer.from_file(path)
    pieces, places = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        assert sum((ids for _, ids in sorted(pieces[i])), []) == [*exact.encode(text or "", add_special_tokens=False).ids, 2]
    for found in places.values():
        size = sum(n for _, n in found)
        assert size <= 4096 and size.bit_count() == 1
        assert [at for at, _ in sorted(found)] == np.cumsum([0, *[n for _, n in sorted(found)]])[:-1].tolist()
    assert packing.pack(table(spark, texts).limit(0), path).count() == 0


def togetherness(rows, topic):
    """The share of neighbouring pieces in a sequence whose documents have the same topic."""
    places = collections.defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, topic(r.doc_id)))
    pairs = [a[1] == b[1] for found in places.values() for a, b in zip(sorted(found), sorted(found)[1:])]
    return sum(pairs) / len(pairs)


def test_packing_brings_related_documents_together_from_afar(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Fifty topics in turn, forty texts each, so that texts of one topic stand far apart.
    texts = [f"{prose(i, 60)} {prose(10 ** 6 + i % 50, 40)}" for i in range(2000)]
    rows = packing.pack(table(spark, texts).repartition(8), path, window=1024, shard_bytes=40000).collect()
    assert {r.doc_id for r in rows} == set(range(2000))
    assert togetherness(rows, lambda i: i % 50) > 0.7


def test_packing_keeps_large_groups_of_copies_together(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [prose(i % 2, 100) for i in range(300)]
    rows = packing.pack(table(spark, texts).coalesce(1), path, window=1024).collect()
    assert togetherness(rows, lambda i: i % 2) > 0.8
