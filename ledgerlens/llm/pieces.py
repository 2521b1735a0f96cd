"""SentencePiece token ids of texts, and texts from ids, without a merge queue.

A merge-type (BPE) vocabulary joins neighbouring pieces, best score first, until none can be
joined. Its result has a useful property: the last token of each prefix of a text is unique.
A token that ends a prefix is the right one if it could stand after the last token of what
comes before it, that is, if merging the two alone leaves the border between them. So a text
is encoded from left to right: an Aho-Corasick automaton names the tokens that end at each
place, the table keeps the one that passes the test, and the ids are read off backwards.

No piece has white space after other characters, or letters beside marks, so texts fall apart
into chunks there, which are encoded once each and then looked up.

Odd input: a null text counts as empty, and an empty one has only the begin and end ids.
Characters that the vocabulary lacks become byte tokens. Repeated rows are encoded row by row.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


class Learned(dict):
    """A dictionary that finds what it lacks by a function."""

    def __init__(self, find: Callable):
        self.find = find

    def __missing__(self, key):
        value = self[key] = self.find(key)
        return value


class Pieces:
    """A merge-type vocabulary with byte fallback, read from the file at `path`."""

    def __init__(self, path: str, chunks: int = 500_000, pairs: int = 500_000):
        """At most `chunks` chunks and `pairs` tests of token pairs are remembered before starting anew."""
        with open(path, "rb") as file:
            model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        rules, kinds = model.normalizer_spec, {p.type for p in model.pieces}
        if model.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (
                rules.add_dummy_prefix and rules.escape_whitespaces and model.trainer_spec.byte_fallback) or kinds - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("only merge-type vocabularies with byte fallback that leave texts as they are")
        self.names = [p.piece for p in model.pieces]
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == BYTE}
        self.begin, self.end = self.names.index("<s>"), self.names.index("</s>")
        back = {i: bytes([b]) for b, i in self.bytes.items()}
        self.parts = [back[i] if i in back else p.piece.replace(SPACE, " ").encode() if p.type == NORMAL else
                      " ⁇ ".encode() if p.type == UNKNOWN else b"" for i, p in enumerate(model.pieces)]
        self.found = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.found.add_word(piece, (len(piece), i))
        self.found.make_automaton()

        longer = [p for p in self.ids if len(p) > 1]
        pairs_inside = {p[i:i + 2] for p in longer for i in range(len(p) - 1)}
        letters = {c for c in set("".join(longer)) if c.isalpha()}
        marks = set("".join(longer)) - letters - {SPACE}
        if any(y == SPACE != x for x, y in pairs_inside):
            self.cut = re.compile("(?s).+").findall
        else:
            mixed = any(x != SPACE and (x in letters) != (y in letters) for x, y in pairs_inside)
            kinds = ["".join(map(re.escape, sorted(k))) for k in ([letters | marks] if mixed else [letters, marks]) if k]
            self.cut = re.compile("|".join([*(f"{SPACE}*[{k}]+" for k in kinds), f"{SPACE}+", f"[^{SPACE}{''.join(kinds)}]+"])).findall
        self.chunks, self.most_chunks = Learned(self._learn), chunks
        self.borders, self.most_pairs = {}, pairs

    def _border_stays(self, left: int, right: int) -> bool:
        """Whether merging the text of two tokens gives back the two."""
        a, text = len(self.names[left]), self.names[left] + self.names[right]
        size, before = [1] * len(text), list(range(-1, len(text) - 1))  # pieces by first place; 0 when merged away
        scores, waiting = self.scores, []
        for i in range(len(text) - 1):
            if (score := scores.get(text[i:i + 2])) is not None:
                waiting.append((-score, i, 2))
        heapify(waiting)
        while waiting:
            _, i, whole = heappop(waiting)
            middle = i + size[i]
            if not size[i] or middle >= len(text) or size[i] + size[middle] != whole:
                continue  # one of the two has been merged since
            if middle == a:
                return False
            size[i], size[middle] = whole, 0
            after, prior = i + whole, before[i]
            if after < len(text):
                before[after] = i
                if (score := scores.get(text[i:after + size[after]])) is not None:
                    heappush(waiting, (-score, i, whole + size[after]))
            if prior >= 0 and (score := scores.get(text[prior:after])) is not None:
                heappush(waiting, (-score, prior, after - prior))
        return True

    def _learn(self, chunk: str) -> bytes:
        """The ids of one chunk, from the table of last tokens by prefix; -1 is a character without a token."""
        last, size = [-1] * (len(chunk) + 1), [1] * (len(chunk) + 1)
        done = 0
        for at, (length, token) in self.found.iter(chunk):
            end = at + 1
            if end == done:
                continue
            before = last[end - length]
            if length < end and before >= 0:
                stays = self.borders.get(pair := before << 32 | token)
                if stays is None:
                    if len(self.borders) >= self.most_pairs:
                        self.borders.clear()
                    stays = self.borders[pair] = self._border_stays(before, token)
                if not stays:
                    continue
            last[end], size[end], done = token, length, end
        ids, end = [], len(chunk)
        while end:
            if last[end] >= 0:
                ids.append(last[end])
            else:
                ids += [self.bytes[b] for b in reversed(chunk[end - 1].encode())]
            end -= size[end]
        return array("I", reversed(ids)).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of `text` with begin and end, as little-endian 32-bit numbers."""
        known, cut = self.chunks, self.cut(SPACE + text.replace(" ", SPACE)) if text else []
        if len(known) >= self.most_chunks:
            known.clear()
        return b"".join([array("I", [self.begin]).tobytes(), *map(known.__getitem__, cut), array("I", [self.end]).tobytes()])

    def decode(self, ids: bytes) -> str:
        """The text of `ids`, without the space that encoding puts before it."""
        text = b"".join(map(self.parts.__getitem__, array("I", ids)))
        return text.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(1)
def vocabulary(path: str) -> Pieces:
    """The vocabulary at `path`, read once in each Python process."""
    return Pieces(path)


def encoded(text: Column, path: str) -> Column:
    """The ids of each text as little-endian 32-bit numbers, begin and end included; every executor needs the file."""

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series([vocabulary(path).encode(t or "") for t in texts], dtype=object)

    return ids(text)


def decoded(ids: Column, path: str) -> Column:
    """The texts that ids stand for."""

    @F.pandas_udf("string")
    def texts(found: pd.Series) -> pd.Series:
        return pd.Series([None if i is None else vocabulary(path).decode(i) for i in found], dtype=object)

    return texts(ids)


def round_trip(text: Column, path: str) -> Column:
    """A struct of each text's `ids`, as by `encoded`, and the `text` that these give back."""

    @F.pandas_udf("ids binary, text string")
    def both(texts: pd.Series) -> pd.DataFrame:
        known = vocabulary(path)
        ids = [known.encode(t or "") for t in texts]
        return pd.DataFrame({"ids": ids, "text": map(known.decode, ids)}, dtype=object)

    return both(text)
