"""Removed passages against every window of every document looked up in a dictionary."""

from __future__ import annotations

import re

import pytest

from barflow.llm import substring_dedup
from barflow.tables import load
from tests.llm.rows import documents, invented, odd_texts, table


def plain(texts: dict, width: int):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first: dict = {}
    for i in sorted(words):
        for at in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][at:at + width]), i)
    out = {}
    for i, own in words.items():
        gone = {at + k for at in range(len(own) - width + 1)
                if first[tuple(own[at:at + width])] < i for k in range(width)}
        out[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return out


def check(df, texts, width):
    got = {r["id"]: (r["n_words"], r["n_removed"], r["kept"])
           for r in substring_dedup.remove_repeats(df, window_words=width).collect()}
    assert got == plain(texts, width)


@pytest.mark.parametrize("width", [1, 7, 50])
def test_odd_texts(spark, width):
    texts = odd_texts()
    check(documents(spark, texts), texts, width)


def test_passages_cut_and_joined(spark):
    base = invented(7, 600)
    texts = {100 - i: " ".join(invented(20 + i, 30) + base[i * 23:i * 23 + 60 + i]
                               + invented(50 + i, 20) + base[i * 11:i * 11 + 49 + i % 3])
             for i in range(20)}
    check(documents(spark, texts), texts, 50)


def test_stored_documents(spark, small):
    df = load(spark, small, "documents")
    check(df, {r["doc_id"]: r["text"] for r in df.collect()}, 50)


def test_null_ids_repeated_rows_and_clashing_columns(spark):
    text = " ".join(invented(9, 80))
    df = table(spark, [(None, text, 1), (5, text, 2), (5, text, 2), (7, text, 3)],
               "doc_id long, text string, key long")
    got = sorted((str(r["id"]), r["n_removed"])
                 for r in substring_dedup.remove_repeats(df).collect())
    assert got == [("5", 0), ("5", 0), ("7", 80), ("None", 0)]
    assert substring_dedup.remove_repeats(df.limit(0)).collect() == []
