"""Packing documents into fixed-length token sequences, related texts together.

BM25 says how related documents are. How many documents hold each word is counted over the whole
table, in a table of `BUCKETS` hashed words whose size never grows, so every task can have it. Each
document is then sent to a group named by a rare word that it shares with at least `COMPANY`
documents, so related ones meet wherever they stood. Groups are read in shards of bounded size,
each with an inverted index of its own. A window starts with a seed document and is filled
greedily with the seed's best unused neighbours of its shard; the last one is cut where the window
ends, and its rest seeds the next window. So windows are full, and what lies in one window shares
rare words. What remains at a shard's end is cut into sequences whose lengths are powers of two,
which need no padding.

A group of many documents, such as copies, is dealt out in pieces, so that no document or word
that many rows share can crowd a task. Related documents whose rare words name different
groups meet only if the groups share a shard.

Odd input: a null text counts as empty, and an empty document holds the end token alone.
Repeated rows and null ids are packed row by row. An empty table gives no pieces.
"""

from __future__ import annotations

import ctypes
import gc
import string
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from .byte_text import chained, mixed, runs

WINDOW = 4096
#: The usual constants of BM25: how soon repeats of a word stop counting, and how much a text's length does.
K1, B = 1.2, 0.75
#: A document's group is named by its rarest word that so many documents share.
COMPANY = 32
#: Larger groups are dealt out in pieces of about so many documents.
PIECE = 128
#: Words are counted by a hash of so many bits; two more places count all documents and all words.
BUCKET_BITS = 20
BUCKETS = 1 << BUCKET_BITS
#: Bytes of text whose words are hashed at a time.
SLICE = 1 << 20
#: Bytes of words: letters in lower case, digits and all of other scripts; zero parts words.
LOWER = np.array([c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 0 for c in range(256)], np.uint8)
SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def release_memory() -> None:
    """Gives back memory that Arrow and the C library keep for later use, so that other work on the same machine has it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def _bytes(values: pa.Array) -> list[bytes]:
    """The values of a text or binary column without nulls; much faster than `to_pylist`."""
    return values.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()


class WordTokens:
    """Token ids of texts, finding those of each different word once, whatever marks follow it.

    For byte-level tokenizers that lower-case, drop white space and cut where letters end.
    A lower-case word of letters goes straight to the tokenizer's model; all else takes the
    full way. Beyond `limit` words it starts anew.
    """

    MARKS = string.punctuation.encode()
    #: Marks that Unicode joins with some small Latin letters but not with their capitals.
    JOINING = ("\u0308", "\u030a", "\u030c", "\u0331")

    def __init__(self, path: str, limit: int = 600_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}
        self.limit = limit

    def documents(self, texts: list[bytes], end_id: int, size: int = 16 << 20) -> list[bytes]:
        """Each text's token ids with `end_id` after them, as little-endian 32-bit numbers; works through about `size` bytes at a time."""
        joining, end = [m.encode() for m in self.JOINING], array("I", [end_id]).tobytes()
        part = np.cumsum([0, *map(len, texts)])[:-1] // size
        out = []
        for some in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(part)) + 1):
            lower = [t if any(m in t for m in joining) else t.lower() for t in map(texts.__getitem__, some)]
            words = pc.ascii_split_whitespace(pa.array(lower, pa.binary()).view(pa.string()))
            coded = words.values.dictionary_encode()
            ids = pa.array(self._words(_bytes(coded.dictionary)), pa.binary())
            joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids.take(coded.indices)), b"")
            out += [i + end for i in _bytes(joined)]
        return out

    def _words(self, words: list[bytes]) -> list[bytes]:
        """The token ids of different words."""
        if len(self.known) > self.limit:
            self.known.clear()
        stems = list(map(self._stem, words))
        marks = [w[len(s):] for w, s in zip(words, stems)]
        self._learn(list({w for w in chain(stems, marks) if w not in self.known}))
        return [self.known[s] + self.known[m] if m else self.known[s] for s, m in zip(stems, marks)]

    def _stem(self, word: bytes) -> bytes:
        """The word without the marks at its end, if a letter or digit stands before them: there the tokenizer always cuts."""
        stem = word.rstrip(self.MARKS)
        if len(stem) == len(word) or stem[-1:].isalnum() or stem.decode("utf-8", "replace").lower()[-1:].isalpha():
            return stem
        return word

    def _whole(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _learn(self, words: list[bytes]) -> None:
        """Adds new words. The many small lists made here hold no cycles, so looking for those would only cost time."""
        collecting = gc.isenabled()
        gc.disable()
        try:
            self._add(words)
        finally:
            if collecting:
                gc.enable()

    def _add(self, words: list[bytes]) -> None:
        texts = [w.decode("utf-8", "replace") for w in words]
        letters = [t.isalpha() and t.islower() and is_normalized("NFC", t) for t in texts]
        accented = [t for t, plain in zip(texts, letters) if plain and not t.isascii()]
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str("\n".join(accented)) if accented else [("",)]
        mapped = dict(zip(accented, as_bytes[0][0].split("\u010a")))  # plain letters stand for themselves
        self.known.update(
            (word, array("I", [i.id for i in self.model.tokenize(mapped.get(text, text))]).tobytes() if plain else self._whole(text))
            for word, text, plain in zip(words, texts, letters))


@lru_cache(1)
def word_tokens(path: str) -> WordTokens:
    """The tokenizer at `path` with the words found so far, kept between the tasks of a Python process."""
    return WordTokens(path)


def word_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The text and the bucket of every word, in order. Works through about `SLICE` bytes at a time."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    found, at = [np.zeros((2, 0), np.int64)], 0
    while at < len(data):
        end = at + SLICE
        while end < len(data) and LOWER[data[end - 1]]:  # never within a word
            end += 1
        low = LOWER[data[at:end]]
        starts, ends = runs(low > 0, np.array([0, len(low)]))
        size = ends - starts
        words = chained(low[low > 0], np.cumsum(size) - size, size) >> np.uint64(64 - BUCKET_BITS)
        found.append(np.stack([starts + at, words.astype(np.int64)]))
        at = end
    starts, words = np.concatenate(found, axis=1)
    return np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right"), words


class Terms:
    """The different words of texts, by text and then bucket, with their `times`; `length` counts all words of each text."""

    def __init__(self, texts: list[bytes]):
        doc, words = word_buckets(texts)
        self.length = np.bincount(doc, minlength=len(texts))
        pairs = np.sort(doc << BUCKET_BITS | words)
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        self.doc, self.words = pairs[first] >> BUCKET_BITS, pairs[first] & (BUCKETS - 1)
        self.times = np.diff(first, append=len(pairs))

    def weights(self, spread: np.ndarray) -> np.ndarray:
        """BM25 weights, given how many documents hold each word, then how many there are and how many words."""
        total, words = spread[BUCKETS:]
        df, length = spread[self.words], self.length[self.doc] * (total / max(words, 1))
        return np.log1p((total - df + 0.5) / (df + 0.5)) * self.times * (K1 + 1) / (self.times + K1 * (1 - B + B * length))


def _texts(batches: Iterator[pa.RecordBatch], size: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of batches with about `size` bytes of text, and these texts."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(lengths) - lengths) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
        for a, b in zip(edges, edges[1:]):
            if a < b:
                rows = batch.slice(a, b - a)
                yield rows, [t or b"" for t in rows["text"].cast(pa.binary()).to_pylist()]


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each word, then how many there are and how many words, as (place, n)."""
    spread = np.zeros(BUCKETS + 2, np.int64)
    for _, texts in _texts(batches):
        terms = Terms(texts)
        spread[:BUCKETS] += np.bincount(terms.words, minlength=BUCKETS)
        spread[BUCKETS:] += len(texts), terms.length.sum()
    release_memory()
    place = np.flatnonzero(spread)
    yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int32)), pa.array(spread[place])], ["place", "n"])


def group_of(texts: list[bytes], spread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word that names each text's group, and how many documents hold it; texts without shared words have -1."""
    doc, words = word_buckets(texts)
    df = spread[words]
    # From `COMPANY` documents up the rarest word, else the one that most share; words of one document name no group.
    rank = np.where(df >= COMPANY, df, np.where(df > 1, (2 << 40) - df, 2 << 40)) << BUCKET_BITS | words
    group, size = np.full(len(texts), -1), np.full(len(texts), spread[BUCKETS])
    if len(doc):
        first = np.flatnonzero(np.diff(doc, prepend=-1))
        best = np.minimum.reduceat(rank, first)
        shared = best >> BUCKET_BITS < 2 << 40
        group[doc[first[shared]]] = best[shared] & (BUCKETS - 1)
        size[doc[first[shared]]] = spread[best[shared] & (BUCKETS - 1)]
    return group, size


class Related:
    """BM25 over the documents of one shard, given their different words and the weights of these in a row.

    A word in over a tenth of the documents has its weights in a row of `wide`, with a place for
    every document: adding up such rows is much faster than following long lists.
    """

    def __init__(self, terms: Terms, weights: np.ndarray):
        self.n = n = len(terms.length)
        held = np.bincount(terms.words, minlength=BUCKETS) > 0
        doc, self.terms = terms.doc, (np.cumsum(held) - 1)[terms.words]
        self.of = np.searchsorted(doc, np.arange(n + 1))
        spread = np.bincount(self.terms, minlength=int(held.sum()))
        often = spread > max(n // 10, 1)
        self.row = np.where(often, np.cumsum(often) - 1, -1)
        self.wide = np.zeros((int(often.sum()), n), np.float32)
        inside = often[self.terms]
        self.wide[self.row[self.terms[inside]], doc[inside]] = weights[inside]
        rest = np.flatnonzero(~inside)
        rest = rest[np.argsort(self.terms[rest], kind="stable")]
        self.doc, self.weight = doc[rest], weights[rest]
        self.first = np.concatenate([[0], np.cumsum(np.where(often, 0, spread))])

    def neighbours(self, seed: int, free: np.ndarray, most: int = 16) -> np.ndarray:
        """The free documents most related to `seed`, best first."""
        terms = self.terms[self.of[seed]:self.of[seed + 1]]
        if not len(terms):
            return terms
        at, size = self.first[terms], self.first[terms + 1] - self.first[terms]
        hits = np.repeat(at - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))
        rows = self.row[terms]
        score = (np.bincount(self.doc[hits], self.weight[hits], self.n) + self.wide[rows[rows >= 0]].sum(axis=0)) * free
        best = np.argpartition(-score, most)[:most] if self.n > most else np.arange(self.n)
        best = best[score[best] > 0]
        return best[np.lexsort((best, -score[best]))]


def arrange(related: Related, lengths: np.ndarray, window: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token once."""
    free, pieces = np.ones(len(lengths), bool), []
    sequence, room, turn, queue = 0, window, 0, []
    seed, usual = -1, max(float(lengths.mean()), 1.0) if len(lengths) else 1.0
    for _ in range(len(lengths)):
        while queue and not free[queue[0]]:
            queue.pop(0)
        if not queue and seed >= 0 and room < window:
            queue = related.neighbours(seed, free, 16 + int(2 * room / usual)).tolist()
        if queue:
            doc = queue.pop(0)
        else:
            while not free[turn]:
                turn += 1
            doc = turn
        free[doc], start, left = False, 0, int(lengths[doc])
        if room == window:
            seed = doc
        while left:
            take = min(left, room)
            pieces.append((doc, start, take, sequence, window - room))
            start, left, room = start + take, left - take, room - take
            if not room:
                sequence, room, seed, queue = sequence + 1, window, doc, []
    return _split_last(pieces, sequence, window - room)


def _split_last(pieces: list, last: int, length: int) -> list:
    """Cuts the last, unfilled sequence into sequences whose lengths are powers of two."""
    keep = [p for p in pieces if p[3] != last]
    rest = [p for p in pieces if p[3] == last]
    sequence, size, offset = last, 1 << max(length.bit_length() - 1, 0), 0
    for doc, start, left, _, _ in rest:
        while left:
            take = min(left, size - offset)
            keep.append((doc, start, take, sequence, offset))
            start, left, offset, length = start + take, left - take, offset + take, length - take
            if offset == size:
                sequence, offset, size = sequence + 1, 0, 1 << max(length.bit_length() - 1, 0)
    return keep


def pack(docs: DataFrame, tokenizer: str, text: str = "text", key: str = "doc_id", end_id: int = 2,
         window: int = WINDOW, shard_bytes: int = 8 << 20) -> DataFrame:
    """Pieces of documents with their place in a sequence: see SCHEMA.

    `start` counts the document's ids before the piece, `doc_tokens` all of them with the
    end token; `offset` is the piece's place in its sequence. `ids` holds the piece's token
    ids as little-endian 32-bit numbers. `tokenizer` is the path of a tokenizers file that
    every executor can read. A shard takes documents until it holds `shard_bytes` of text.
    """

    spark = docs.sparkSession
    rows = docs.select(docs[key].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"))
    counts = rows.select("text").mapInArrow(count_words, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    spread = np.zeros(BUCKETS + 2, np.int64)
    spread[counts["place"].to_numpy()] = counts["n"].to_numpy()
    shared = spark.sparkContext.broadcast(spread)

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 40
        for batch, texts in _texts(batches):
            group, size = group_of(texts, shared.value)
            spot = mixed(np.arange(at, at + len(texts), dtype=np.uint64))
            piece = spot % np.maximum(-(-size // PIECE), 1).astype(np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(group), pa.array(piece.astype(np.int64))], ["doc_id", "text", "group", "piece"])
            at += len(texts)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
        keys, found, size = [], [], 0
        for batch, texts in _texts(batches, 1 << 20):
            keys += batch["doc_id"].to_pylist()
            found += texts
            size += sum(map(len, texts))
            if size >= shard_bytes:
                yield keys, found
                keys, found, size = [], [], 0
        if keys:
            yield keys, found

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, sequence = word_tokens(tokenizer), TaskContext.get().partitionId() << 33
        for keys, texts in shards(batches):
            terms = Terms(texts)
            related = Related(terms, terms.weights(shared.value).astype(np.float32))
            del terms
            ids = tokens.documents(texts, end_id)
            lengths = np.array([len(i) // 4 for i in ids])
            pieces = np.array(arrange(related, lengths, window), np.int64).reshape(-1, 5).T
            del related, texts
            doc, start, length, place, offset = pieces
            for a in range(0, len(doc), 1024):
                b = slice(a, a + 1024)
                yield pa.RecordBatch.from_arrays([
                    pa.array([keys[d] for d in doc[b]], pa.int64()), pa.array(start[b]), pa.array(length[b]), pa.array(lengths[doc[b]]),
                    pa.array(sequence + place[b]), pa.array(offset[b]),
                    pa.array([ids[d][4 * i:4 * (i + n)] for d, i, n in zip(doc[b], start[b], length[b])], pa.binary()),
                ], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            sequence += int(place.max()) + 1
            del ids
            release_memory()

    near = rows.mapInArrow(grouped, "doc_id long, text string, group long, piece long").repartition("group", "piece")
    return near.sortWithinPartitions("group", "piece").select("doc_id", "text").mapInArrow(packed, SCHEMA)
