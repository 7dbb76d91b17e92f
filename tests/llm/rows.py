"""Small document tables for the corpus operators, and helpers to compare results."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def table(spark, rows, schema: str = SCHEMA, partitions: int = 3):
    return spark.createDataFrame(rows, schema).repartition(partitions)


def documents(spark, texts: dict):
    return table(spark, [(i, t, "en", "a", None if t is None else len(t))
                         for i, t in texts.items()])


def invented(seed: int, words: int, alphabet: str = "abcdefgh") -> list[str]:
    """Random words made up for a test."""
    draw = random.Random(seed)
    return ["".join(draw.choices(alphabet, k=draw.randint(2, 7))) for _ in range(words)]


def odd_texts() -> dict:
    """Null, empty, blank and very long texts, repeats and near repeats, made up for tests."""
    base = invented(1, 400)
    other = invented(2, 300)
    return {
        1: None, 2: "", 3: " \n\t ", 4: "word", 5: "\x1c\x1d odd \x85 spaces　here",
        6: " ".join(base), 7: " ".join(base), 8: " ".join(base[:200] + ["new"] + base[200:]),
        9: " ".join(other[:100] + base[50:150] + other[100:]),
        10: " ".join(other), 11: "\n".join(" ".join(base[i:i + 9]) for i in range(0, 400, 9)),
        12: " ".join(["same"] * 500), 13: " ".join(["same"] * 120),
        14: " ".join(invented(3, 30_000)), 15: "é漢 😀 don't we'll 123  x\r\n",
    }
