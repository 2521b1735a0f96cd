"""Small made-up documents for the corpus operators, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, words int, label string"


def table(spark, texts, source="a", lang="en"):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(i, t, lang, source, None if t is None else len(t), "x", 7, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmno", k=draw.randint(2, 8))) for _ in range(words))


ODD = [None, "", "  \n\t ", "word", "word", "a " * 30000, "é  \x00 \U0001f600 %s {}"]
