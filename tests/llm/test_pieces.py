"""Piece tokens equal those of the sentencepiece library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerlens.llm.pieces import Pieces, decoded, encoded

from .rows import ODD, prose, table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PATH)


def test_random_texts(library):
    ours, draw = Pieces(PATH, chunks=500, pairs=500), random.Random(5)
    letters = " ▁\n\tabcdeinorst'.,-0123()<>\"éñü中国²\0\U0001f600�ʼ"
    names = [n.replace("▁", " ") for n in ours.ids]
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 40))) for _ in range(4000)]
    texts += ["".join(draw.choices(names, k=draw.randint(1, 12))) for _ in range(4000)]
    texts += [f"a{' ' * n}b" for n in range(70)] + ["a" * 20000, " " * 20000, prose(3, 20000)]
    for text in texts:
        ids = ours.encode(text)
        expected = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == expected, text[:80]
        assert ours.decode(ids) == library.decode(expected)


def test_columns(spark, library):
    docs = table(spark, ODD)
    rows = docs.select("doc_id", encoded(F.col("text"), PATH).alias("ids")).select("*", decoded(F.col("ids"), PATH).alias("back")).collect()
    for row in rows:
        expected = library.encode(ODD[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == expected and row.back == library.decode(expected)
    assert table(spark, []).select(encoded(F.col("text"), PATH)).count() == 0
