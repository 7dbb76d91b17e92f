"""Spelling variants against every single-letter change of every word looked up in a dictionary."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

from barflow.llm import spelling
from barflow.tables import load
from tests.llm.rows import invented, table


def plain_neighbours(words: set) -> dict:
    """Words are near if they agree after one letter is taken out, at the same place in both for
    words of one length."""
    same, near = defaultdict(set), defaultdict(set)
    for word in words:
        for at in range(len(word)):
            same[word[:at], word[at + 1:]].add(word)
            shorter = word[:at] + word[at + 1:]
            if shorter in words:
                near[word].add(shorter)
                near[shorter].add(word)
    for group in same.values():
        for word in group:
            near[word] |= group - {word}
    return near


def plain_forms(n: dict) -> set:
    near, form = plain_neighbours(set(n)), {}
    for word in n:
        best = min(near[word], key=lambda w: (-n[w], w), default=None)
        form[word] = best if best is not None and n[best] >= 5 * n[word] else None
    out = set()
    for word in n:
        root = word
        while form[root] is not None:
            root = form[root]
        out.add((word, form[word], root, n[word], len(near[word]), n.get(form[word])))
    return out


def forms(df) -> set:
    rows = [tuple(r) for r in spelling.variant_forms(df).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_stored_documents(spark, small, monkeypatch):
    texts = {r["doc_id"]: r["text"] for r in load(spark, small, "documents").collect()}
    counts: Counter = Counter()
    for name, text in texts.items():
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            check = zlib.crc32(f"{name}:{word}".encode())
            if check % 199 == 0:
                at = check % len(word)
                word = word[:at] + word[at + 1:]
            counts[word] += 1
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    got = [tuple(r) for r in spelling.document_variants(spark, small).collect()]
    assert len(got) == len(kept) and set(got) == plain_forms(kept)


def test_dense_words_chains_and_long_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TRIE_LETTERS", 9)
    draw = random.Random(4)
    words = {"".join(draw.choices("aбé", k=draw.randint(1, 11))) for _ in range(1500)}
    long = "".join(invented(3, 60))
    words |= {long, long[1:], long[:-1], long[:90] + "x" + long[90:], long[:90] + "y" + long[91:],
              long[:50] + long[51:], "a" * 70, "a" * 71, "a" * 72}
    n = {w: draw.choice([1, 2, 5, 10, 26, 200, 1000, 9000]) for w in words}
    assert forms(table(spark, list(n.items()), "word string, n long")) == plain_forms(n)


def test_null_texts_and_empty_tables(spark):
    df = table(spark, [(None, None, 1), (1, "Straße STRASSE naïve-naïve ×÷", 2), (1, "", 3),
                       (None, "Straße 漢", 4)], "doc_id long, text string, n long")
    got = {tuple(r) for r in spelling.word_counts(df, least_letters=1).collect()}
    assert got == {("straße", 2), ("strasse", 1), ("naïve", 2), ("×÷", 1)}
    empty = spelling.word_counts(df.limit(0))
    assert empty.collect() == [] and forms(empty) == set()
