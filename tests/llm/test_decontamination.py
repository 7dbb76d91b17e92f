"""Benchmark passages against every window of every document looked up in a dictionary."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from barflow.llm import decontamination
from barflow.tables import load
from tests.llm.rows import documents, invented, odd_texts, table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def plain(texts: dict, items: list, width: int) -> dict:
    windows: dict = {}
    for name, text in items:
        own = words(text)
        for at in range(max(1, len(own) - width + 1) if own else 0):
            windows.setdefault(tuple(own[at:at + width]), set()).add(name)
    sizes, out = {len(w) for w in windows}, {}
    for i, text in texts.items():
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for at in range(len(own) - size + 1):
                names = windows.get(tuple(own[at:at + size]))
                if names:
                    hit |= set(range(at, at + size))
                    found |= names
        out[i] = (len(own), sorted(hit), sorted(str(n) for n in found if n is not None))
    return out


def check(df, bench, texts, items, width, **options):
    got = {r["id"]: (r["n_words"], [k for s in r["spans"] for k in range(s["first"], s["last"])],
                     r["items"])
           for r in decontamination.benchmark_passages(
               df, bench, window_words=width, **options).collect()}
    assert got == plain(texts, items, width)


@pytest.mark.parametrize("width,shard,chars", [(10, 1 << 20, 10**6), (3, 64, 10**6), (10, 97, 900)])
def test_odd_texts(spark, monkeypatch, width, shard, chars):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", shard)
    texts = odd_texts()
    base = texts[6].split()
    items = [(1, " ".join(base[20:60]).upper()), (2, " ".join(base[40:49])), (3, None), (4, ""),
             (5, "same, same!"), (6, texts[14][5000:5300]), (10, " ".join(base[30:45])),
             (None, " ".join(base[100:115])), (7, " ".join(invented(77, 30))), (8, "漢"),
             (8, "don't we'll"), (1, " ".join(base[20:60]))]
    check(documents(spark, texts), table(spark, items, "item_id long, text string"), texts,
          items, width, block_chars=chars)


def test_stored_documents(spark, small):
    df, bench = load(spark, small, "documents"), load(spark, small, "benchmark")
    check(df, bench, {r["doc_id"]: r["text"] for r in df.collect()},
          [(r["item_id"], r["text"]) for r in bench.collect()], 10)


def test_empty_tables_and_repeated_rows(spark):
    df = table(spark, [(None, "a b c", 1), (2, "a b c", 2), (2, "a b c", 2)],
               "doc_id long, text string, spans long")
    bench = table(spark, [(1, "B c")], "item_id long, text string")
    find = decontamination.benchmark_passages
    assert sorted(str(r["id"]) + str([tuple(s) for s in r["spans"]])
                  for r in find(df, bench).collect()) == ["2[(1, 3)]", "2[(1, 3)]", "None[(1, 3)]"]
    assert [r["spans"] for r in find(df, bench.limit(0)).collect()] == [[], [], []]
    assert find(df.limit(0), bench).collect() == []
    assert decontamination.uncontaminated(df, bench).collect() == []


def test_index_finds_every_occurrence():
    draw = random.Random(5)
    for letters, size in ((2, 300), (3, 40), (6, 2000)):
        text = np.array([draw.randrange(letters) for _ in range(size)] + [0])
        index = decontamination.FMIndex(text, letters)
        for width in (1, 2, 5):
            phrase = np.array([[draw.randrange(1, letters) for _ in range(width)]])
            low, high = index.search(phrase)
            assert sorted(index.locate(np.arange(low[0], high[0])).tolist()) == [
                i for i in range(size) if text[i:i + width].tolist() == phrase[0].tolist()]
