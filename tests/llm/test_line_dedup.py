"""Deleted lines against all blocks of lines looked up in a dictionary."""

from __future__ import annotations

import random

import pytest

from barflow.llm import line_dedup
from barflow.tables import load
from tests.llm.rows import documents, odd_texts, table


def plain(texts: dict, least: int):
    lines = {i: t.split("\n") for i, t in texts.items() if t is not None}
    first: dict = {}
    gone = {i: set() for i in lines}
    for i in sorted(lines):
        for width in range(1, len(lines[i]) + 1):
            for at in range(len(lines[i]) - width + 1):
                block = tuple(lines[i][at:at + width])
                if sum(len(x) + 1 for x in block) >= least:
                    if first.setdefault(block, (i, at)) != (i, at):
                        gone[i].update(range(at, at + width))
    return {i: None if t is None else "\n".join(
        x for k, x in enumerate(lines[i]) if k not in gone[i]) for i, t in texts.items()}


def check(df, texts, least=line_dedup.MIN_CHARS):
    got = {r["doc_id"]: r["text"]
           for r in line_dedup.drop_repeated_lines(df, min_chars=least).collect()}
    assert got == plain(texts, least)


@pytest.mark.parametrize("least", [1, 2, 12, 40])
def test_runs(spark, least):
    texts = {
        1: "short\nlines\nin a row that repeat\nas one run", 2: "new\nshort\nlines\nin a row that "
        "repeat\nas one run\nend", 3: "lines\nother\nlines\nother\nlines\nother\nlines\nother",
        4: "a\nb\nc\nd\ne\nf\ng\nh\ni\nj", 5: "x\na\nb\nc\nd\ne\nf\ng\nh\ny", 6: "\n\n\n\n\n\n",
        7: "one line that is long enough on its own to count", 8: None, 9: "",
        10: "before\none line that is long enough on its own to count\nafter\n",
    }
    check(documents(spark, texts), texts, least)


def test_runs_of_every_number_of_lines(spark):
    for size in (3, 18):
        menu = [f"{k} {'dish'.ljust(size, '.')}" for k in range(16)]
        texts = {0: "\n".join(menu)}
        for lines in range(2, 16):
            texts[lines] = f"{lines} before\n" + "\n".join(menu[:lines]) + f"\n{lines} after"
        check(documents(spark, texts), texts)
    long = "a line that is long enough on its own to count"
    texts = {1: f"{long}\nb\nc\n{long}!", 2: f"x\n{long}\nb\nc\ny", 3: f"z\nb\nc\n{long}!\nb"}
    check(documents(spark, texts), texts)
    kept = line_dedup.drop_repeated_lines(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["text"] for r in kept} == {1: texts[1], 2: "x\ny", 3: "z\nb"}


def test_random_runs(spark):
    draw = random.Random(5)
    texts = {i: "\n".join(draw.choice(["", "a", "bcd", "efghijk", "l" * 15])
                          for _ in range(draw.randrange(40))) for i in range(40)}
    for least in (3, 16, 33):
        check(documents(spark, texts), texts, least)


def test_odd_texts_and_stored_documents(spark, small):
    texts = odd_texts()
    check(documents(spark, texts), texts)
    df = load(spark, small, "documents")
    check(df, {r["doc_id"]: r["text"] for r in df.collect()})


def test_columns_null_ids_and_repeated_rows(spark):
    line = "a line that is long enough to be looked at here"
    df = table(spark, [(2, line, 9, 1), (2, line, 9, 1), (None, line, None, 2), (3, "x", 1, 3)],
               "doc_id long, text string, n_chars long, line long")
    kept = line_dedup.drop_repeated_lines(df)
    assert kept.schema == df.schema
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [
        (2, "", 0, 1), (2, "", 0, 1), (None, line, len(line), 2), (3, "x", 1, 3)]))
    assert line_dedup.drop_repeated_lines(df.limit(0)).collect() == []
