"""The mix against its rules: targets by repeated sharing, caps, agreement of reruns."""

from __future__ import annotations

import math
import re

import pytest

from barflow.llm import mixing
from barflow.tables import load
from tests.llm.rows import SCHEMA, odd_texts, table


def plain_targets(sizes: dict, share=1.5, cap=2.0, weights=(5, 2, 1)):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, target, free = share * sum(sizes.values()), {}, set(names)
    while free:
        each = left / sum(weight[s] for s in free)
        over = {s for s in free if each * weight[s] > cap * sizes[s]}
        if not over:
            return target | {s: each * weight[s] for s in free}
        for s in over:
            target[s] = cap * sizes[s]
            left -= target[s]
        free -= over
    return target


def words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 50, "é": 70, None: 400}, {"a": 0, "b": 0}, {"x": 7},
    {"a": 100, "b": 100, "c": 100, "d": 100}, {"B": 5, "a": 10**9, "Ω": 3, "z": 0}])
def test_targets(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(df, 1.5, 2.0, (5, 2, 1))
           .collect()}
    want = plain_targets(sizes)
    assert got.keys() == want.keys()
    assert all(math.isclose(got[s], want[s], abs_tol=1e-6) for s in want)


def test_stored_documents(spark, medium):
    rows = mixing.document_mix(spark, medium).collect()
    texts = {r["doc_id"]: (words(r["text"]), r["source"])
             for r in load(spark, medium, "documents").collect()}
    assert {r["doc_id"]: r["size"] for r in rows} == {i: t[0] for i, t in texts.items()}
    taken: dict = {}
    for r in rows:
        assert r["taken"] <= 2 * r["size"]
        source = taken.setdefault(texts[r["doc_id"]][1], [0, r["target"]])
        source[0] += r["taken"]
    for got, target in taken.values():
        assert abs(got - target) <= 2 * mixing.BLOCK_WORDS
    again = mixing.document_mix(spark, medium).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_mixed_texts_are_the_pieces_taken(spark):
    rows = [(i, t, None, s, None) for i, t in odd_texts().items() for s in ("a", "b", None)
            if (i + len(s or "")) % 3 or i > 13]
    rows = [(100 * k + r[0], *r[1:]) for k, r in enumerate(rows)]
    df = table(spark, rows, SCHEMA)
    sizes, taken = mixing.mix(df)
    total = sum(r["last"] - r["first"] for r in taken.collect())
    mixed = mixing.mixed_documents(df)
    assert mixed.columns == df.columns
    got = mixed.collect()
    assert sum(words(r["text"]) for r in got) == total
    texts = {r[0]: r[1] for r in rows}
    whole = [r for r in got if r["text"] == texts[r["doc_id"]]]
    assert whole and all(r["n_chars"] == len(r["text"]) for r in got)
    for r in got:
        own = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]])
        assert set(re.findall(r"[^\x20\x09-\x0D]+", r["text"])) <= set(own)
    assert sizes.count() == len(rows)


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, "a b c", None, "s", None)] * 3 + [(None, "d e", None, "s", None)] * 2 + [
        (None, None, None, None, None)]
    df = table(spark, rows, SCHEMA)
    sizes, taken = mixing.mix(df, block_words=2)
    per_row: dict = {}
    for r in taken.collect():
        per_row[r["row"]] = per_row.get(r["row"], 0) + r["last"] - r["first"]
    size = {r["row"]: r["size"] for r in sizes.collect()}
    assert len(size) == 6 and all(n <= 2 * size[r] for r, n in per_row.items())
    assert mixing.mixed_documents(df.limit(0)).collect() == []
