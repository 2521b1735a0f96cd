"""Licences named in texts: by notice phrases and by machine-readable tags.

All notice phrases are found in one pass by an Aho-Corasick automaton over the text's
words. Tags such as `SPDX-License-Identifier: (MIT OR Apache-2.0) AND BSD-3-Clause` are
read by a shunting-yard parser, whose operators tell how freely the whole may be used:
`or` gives the choice of the freer side, `and` binds to the stricter, and `with` an
exception loosens a licence somewhat.

`score` is from 0 (no licence found, or none that is known) to 1 (hardly any conditions).
Where a text names several licences, the strictest counts.

Odd input: a null or empty text has no words and names nothing. A broken expression counts
as far as its licences can be read. Repeated rows are scanned row by row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame

#: Notice phrases whose places are reported, and their labels.
NOTICES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further phrases that only add a label.
FURTHER = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "all rights reserved": "reserved",
}
TAG = "spdx license identifier"
#: How freely a licence lets a text be used.
FREEDOM = {name: freedom for freedom, names in {
    1.0: "cc0 cc-pddc unlicense 0bsd wtfpl pddl mit-0",
    0.9: "mit isc bsd apache zlib libpng bsl ncsa x11 postgresql psf python php openssl ms-pl unicode w3c upl afl artistic blueoak curl hpnd intel ruby tcl vim",
    0.8: "cc-by odc-by ofl ftl",
    0.6: "mpl epl cpl cddl ipl spl apsl ms-rl nposl erlpl",
    0.5: "lgpl lgpllr cc-by-sa odbl eupl cecill osl gfdl cal sleepycat",
    0.3: "gpl qpl rpl",
    0.2: "agpl sspl cc-by-nc cc-by-nc-sa cc-by-nd cc-by-nc-nd polyform-noncommercial",
    0.1: "busl elastic",
    0.0: "reserved",
}.items() for name in names.split()}
SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")

_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_TAG = re.compile(r"SPDX-License-Identifier\s*:([^\n]*)", re.I)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}


def family(name: str) -> str | None:
    """The known licence that an identifier such as GPL-3.0-or-later belongs to."""
    name = name.lower().rstrip("+")
    return max((k for k in FREEDOM if name == k or name.startswith(k + "-")), key=len, default=None)


def evaluate(expression: str) -> tuple[float, set[str]]:
    """How freely a licence expression lets a text be used, and the known licences in it."""
    values, waiting, labels, after_value = [], [], set(), False

    def apply(operator: str) -> None:
        if len(values) > 1:
            b, a = values.pop(), values.pop()
            values.append({"or": max(a, b), "and": min(a, b), "with": min(1.0, a + 0.1)}[operator])

    for token in _TOKEN.findall(expression):
        binds = _BINDS.get(token.lower())
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply(waiting.pop())
            if waiting:
                waiting.pop()
        elif binds:
            while waiting and waiting[-1] != "(" and _BINDS[waiting[-1]] >= binds:
                apply(waiting.pop())
            waiting.append(token.lower())
        elif after_value:
            break  # two names in a row: the expression is over and other text follows
        else:
            exception = bool(waiting) and waiting[-1] == "with"
            known = None if exception else family(token)
            labels |= {known} if known else set()
            values.append(FREEDOM.get(known, 0.0))
        after_value = token != "(" and not binds
    while waiting:
        if (operator := waiting.pop()) != "(":
            apply(operator)
    return (values[0] if values else 0.0), labels


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in [*NOTICES.items(), *FURTHER.items(), (TAG, None)]:
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """What SCHEMA lists after the id, for one text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_WORDS).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    places, base, labels, scores = [], set(), set(), []
    tagged, word, past = False, 0, 0
    for end, (phrase, label) in automaton.iter(line):
        if phrase in NOTICES:
            start = end - len(phrase) - 1
            word += line.count(" ", past, start) - line.count(" ", start, past)
            past = start
            places.append(word)
            base.add(label)
        if label:
            labels.add(label)
        tagged |= phrase == TAG
    scores = [FREEDOM[x] for x in labels]
    for tag in _TAG.finditer(text) if tagged else ():
        score, named = evaluate(tag[1])
        scores.append(score)
        labels |= named
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), min(scores, default=0.0))


def find_licenses(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row of `docs`: words, places of the NOTICES (count, first and last word), labels and score."""

    def scanned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = _automaton()
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        for frame in frames:
            rows = [(k, *scan(t, automaton)) for k, t in zip(frame.iloc[:, 0], frame.iloc[:, 1])]
            yield pd.DataFrame(rows, columns=names).astype({c: "Int64" for c in ("doc_id", "first_word", "last_word")})

    return docs.select(docs[key].cast("long"), docs[text].cast("string")).mapInPandas(scanned, SCHEMA)
