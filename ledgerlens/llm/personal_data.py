"""Finding personal data in text, also where it is disguised.

Four kinds of identifiers are looked for: e-mail addresses, IP addresses, card numbers and
phone numbers. A second look undoes disguises: letters borrowed from other scripts,
invisible characters, digits spelled as words, and "name (at) host dot com". The text is
rewritten piece by piece while remembering where each piece came from, searched again, and
what is found is mapped back to the original characters. Only finds that owe something to
a rewritten piece and reach beyond every plain find are added; blanking covers both.

Offsets count characters (code points) of the original text; the end is exclusive.

Odd input: a null or empty text holds nothing. Repeated rows are searched row by row.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from .domains import TOP_LEVEL

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:long,end:long,disguised:boolean>>"

HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: The end of an address's local part in letters of the Latin, Greek and Cyrillic scripts.
WIDE_LOCAL = re.compile(r"[A-Za-z0-9._%+\-\u00c0-\u052f]+@")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Looking behind for a digit changes no match, but keeps long digit runs from being tried at every place.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

#: Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(zip(
    "АВЕКМНОРСТХІЈЅаеорсухіјѕԁһԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοα",
    "ABEKMHOPCTXIJSaeopcyxijsdhqwABEZHIKMNOPTYXoa",
)) | {chr(c): chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
INVISIBLE = "­​‌‍⁠﻿"
NUMBERS = {w: str(i) for i, w in enumerate(("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"))} | {"oh": "0"}

_NUMBER = "(?:" + "|".join(NUMBERS) + ")"
#: Where "at" and "dot" stand without brackets, the host must end in a registered domain to be told from prose.
_ENDINGS = "|".join(TOP_LEVEL)
#: "At the dot in" is prose: before endings that are common words, these are no hosts.
_PROSE = r"(?:the|an?|this|that|each|every|any|one|another|which|my|your|his|her|its|our|their)\s+dot\s+(?:am|as|at|be|by|do|here|how|in|is|it|like|me|my|no|now|one|so|to|you)\b"
_OPEN, _CLOSE = r"[\[({<]\s*", r"\s*[\])}>]"
_DOT = rf"(?:\s*{_OPEN}(?:dot|\.){_CLOSE}\s*|\s+dot\s+)"
DISGUISE = re.compile(
    rf"(?P<digits>(?:\bplus[ -])?(?<![^\W_]){_NUMBER}(?:(?:[ -]|{_DOT}){_NUMBER}){{3,}}(?![^\W_]))"
    rf"|(?P<at>(?:(?<!\s)\s+)?{_OPEN}(?:at|@){_CLOSE}\s*"
    rf"|(?<=[A-Za-z0-9])\s+at\s+(?!{_PROSE})(?=[A-Za-z0-9-]+(?:(?:\.|{_DOT})[A-Za-z0-9-]+)*?{_DOT}(?:{_ENDINGS})\b))"
    rf"|(?P<dot>(?<=[A-Za-z0-9-]){_DOT}(?=[A-Za-z0-9]))"
    rf"|(?P<letter>(?-i:[{''.join(map(re.escape, LOOKALIKES))}{INVISIBLE}]))", re.I)
_INSIDE = re.compile(rf"({_DOT})|plus|{_NUMBER}", re.I)
#: Every disguise in plain letters has the word "dot", one of these, or digits spelled in a row.
_BRACKETED = re.compile(rf"{_OPEN}(?:at|@|\.){_CLOSE}", re.I)
_SPELLED = re.compile(rf"{_NUMBER}[ -]{_NUMBER}[ -]{_NUMBER}[ -]{_NUMBER}", re.I)


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, str, int]]:
    """Identifiers as written: (start, kind, end) by start, then kind."""
    found, past, at = [], 0, text.find("@")
    while at >= 0:
        host = HOST.match(text, at)
        if host:
            start = at
            while start > past and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                past = host.end()
                found.append((start, "email", past))
        at = text.find("@", at + 1)
    if DIGIT.search(text):
        found += [(m.start(), "ip", m.end()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), "card", m.end()))
        if "+" in text:
            found += [(m.start(), "phone", m.end()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def _rewritten(m: re.Match) -> str:
    if m.lastgroup == "letter":
        return LOOKALIKES.get(m[0], "")
    if m.lastgroup == "digits":
        return "".join("." if x[1] else NUMBERS.get(x[0].lower(), "+") for x in _INSIDE.finditer(m[0]))
    return "@" if m.lastgroup == "at" else "."


def _wide_addresses(text: str) -> list[tuple[int, str, int]]:
    """Addresses with letters beyond ASCII before the at sign."""
    found, at = [], 0 if text.isascii() else text.find("@") + 1
    while at:
        host = HOST.match(text, at - 1)
        start = at - 1
        while host and start and WIDE_LOCAL.match(text[start - 1] + "@"):
            start -= 1
        if host and not text[start:at].isascii():
            found.append((start, "email", host.end()))
        at = text.find("@", at) + 1
    return found


def disguised_spans(text: str) -> list[tuple[int, str, int]]:
    """Identifiers that show only once disguises are undone, at their original places."""
    if text.isascii():
        low = text.lower()
        if "dot" not in low and not _BRACKETED.search(low) and not _SPELLED.search(low):
            return []
    found = _wide_addresses(text)
    pieces, places, size, past = [], [], 0, 0  # places: (start in the new text, in the old one, rewritten)
    for m in DISGUISE.finditer(text):
        new = _rewritten(m)
        places += [(size, past, False), (size + m.start() - past, m.start(), True)]
        pieces += [text[past:m.start()], new]
        size, past = size + m.start() - past + len(new), m.end()
    if not pieces:
        return found
    places.append((size, past, False))
    pieces.append(text[past:])
    starts = [p[0] for p in places]
    for start, kind, end in plain_spans("".join(pieces)):
        a, b = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        if any(p[2] for p in places[a:b + 1]):
            old = places[a][1] + (0 if places[a][2] else start - places[a][0])
            to = places[b + 1][1] if places[b][2] else places[b][1] + end - places[b][0]
            found.append((old, kind, to))
    return found


def find_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    """All finds (kind, start, end, disguised) by start, then kind."""
    plain = plain_spans(text := text or "")
    starts, reach = [s for s, _, _ in plain], [0, *accumulate((e for _, _, e in plain), max)]
    extra = [(start, kind, end) for start, kind, end in disguised_spans(text) if reach[bisect_right(starts, start)] < end]
    every = [(s, k, e, False) for s, k, e in plain] + [(s, k, e, True) for s, k, e in dict.fromkeys(extra)]
    return [(k, s, e, d) for s, k, e, d in sorted(every, key=lambda x: (x[0], KINDS.index(x[1]), x[2]))]


def spans(text: Column) -> Column:
    """The personal data in each text, as an array of SPANS."""

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "disguised")
        return pd.Series([[dict(zip(names, s)) for s in find_spans(t)] for t in texts], dtype=object)

    return find(text)


def redacted(text: Column) -> Column:
    """Each text with its personal data replaced by the kind in brackets, such as [email]; null stays null."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else _redact(t) for t in texts], dtype=object)

    return redact(text)


def _redact(text: str) -> str:
    out, past = [], 0
    for kind, start, end, _ in find_spans(text):
        if start >= past:
            out += [text[past:start], f"[{kind}]"]
        past = max(past, end)
    return "".join([*out, text[past:]]) if out else text
