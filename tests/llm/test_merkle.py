"""The manifest against a tree built level by level in plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from barflow.llm import merkle
from barflow.tables import load
from tests.llm.rows import documents, odd_texts, table


def h(*parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, more=0) -> str:
    values = [row["doc_id"], row["source"], row["lang"],
              None if row["n_chars"] is None else row["n_chars"] + more, row["text"]]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes: list[str]):
    """The root, and per leaf the (left, right) siblings on its way up."""
    ways, at, tier = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(tier) > 1:
        for way, i in zip(ways, at):
            way.append((tier[i - 1] if i % 2 else "",
                        "" if i % 2 else "".join(tier[i + 1:i + 2])))
        tier = [h(*tier[i:i + 2]) for i in range(0, len(tier), 2)]
        at = [i // 2 for i in at]
    return tier[0], ways


def plain(rows: list[dict]) -> list[tuple]:
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    own = {lang: sorted((r for r in rows if r["lang"] == lang), key=lambda r: (
        r["doc_id"] is not None, r["doc_id"] or 0, leaf(r))) for lang in langs}
    trees = {lang: tree([leaf(r) for r in own[lang]]) for lang in langs}
    root, above = tree([trees[lang][0] for lang in langs])
    out = []
    for lang, up in zip(langs, above):
        subroot, ways = trees[lang]
        for row, way in zip(own[lang], ways):
            altered = zlib.crc32(str(row["doc_id"]).encode()) % 7 == 0
            node = leaf(row, 1 if altered and row["doc_id"] is not None else 0)
            for left, right in way + up:
                node = h(left, node, right)
            out.append((row["doc_id"], leaf(row), subroot, root,
                        h(*[x for pair in way + up for x in pair]), node, node == root))
    return out


def check(spark, df, monkeypatch):
    monkeypatch.setattr(merkle, "documents", lambda *_: df)
    got = [tuple(r) for r in merkle.document_proofs(spark, "").collect()]
    assert sorted(got, key=str) == sorted(plain([r.asDict() for r in df.collect()]), key=str)


@pytest.mark.parametrize("band", [1, 2, 10])
def test_stored_documents(spark, small, monkeypatch, band):
    monkeypatch.setattr(merkle, "BAND", band)
    check(spark, load(spark, small, "documents"), monkeypatch)


def test_nulls_repeated_rows_and_lone_leaves(spark, monkeypatch):
    check(spark, documents(spark, odd_texts()), monkeypatch)
    rows = [(None, "a", "en", "x", 1), (3, None, None, None, None), (3, "b", "en", "x", 1),
            (3, "b", "en", "x", 1), (2, "é", "ü", "x", 1), (14, "", "zz", "", 0),
            (4, "é漢", "ü", "y", None), (9, "-", "ü", "-", 1)]
    check(spark, table(spark, rows), monkeypatch)
    check(spark, table(spark, rows[:1]), monkeypatch)


def test_empty_table_and_clashing_columns(spark, monkeypatch):
    df = table(spark, [(1, "a", "en", 5), (2, "b", "en", 6)],
               "doc_id long, text string, lang string, leaves long")
    found = merkle.proofs(df, merkle.leaf_digest("doc_id", "text"), keep=("leaves",)).collect()
    assert sorted(r["item"]["leaves"] for r in found) == [5, 6]
    assert merkle.proofs(df.limit(0), merkle.leaf_digest("text")).collect() == []
