"""Encoding against the reference library for the rank files, and exact round trips."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
import tiktoken

from barflow.llm import bpe
from barflow.tables import load
from tests.llm.rows import documents, odd_texts

# The split pattern published with the rank files.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@pytest.fixture(scope="module")
def words():
    return bpe.vocabulary(bpe.ranks_file())


@pytest.fixture(scope="module")
def library(words):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=words.ranks,
                             special_tokens={})


def packed(library, text):
    return np.array(library.encode_ordinary(text or ""), dtype="<u4").tobytes()


def test_random_texts(words, library):
    draw = random.Random(1)
    parts = list("ab1 '\n\t 　.,!é٣ß\x85strevmld  \r") + ["'s", "'re", "'LL", "😀", "漢", " the"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 20))) for _ in range(3000)]
    assert list(words.encode(texts)) == [packed(library, t) for t in texts]


@pytest.mark.parametrize("text", ["a" * 5000, "abc" * 3000, "Wort" * 900, "é漢" * 300])
def test_long_slices(words, library, text):
    assert next(words.encode([text])) == packed(library, text)


def test_tables(spark, small, library):
    odd = odd_texts()
    stored = load(spark, small, "documents")
    for df, texts in ((documents(spark, odd), odd),
                      (stored, {r["doc_id"]: r["text"] for r in stored.collect()})):
        got = {r["id"]: (bytes(r["ids"]), bytes(r["decoded"]))
               for r in bpe.encode(df, bpe.ranks_file()).collect()}
        assert got == {i: (packed(library, t), (t or "").encode()) for i, t in texts.items()}


def test_empty_table(spark):
    assert bpe.encode(documents(spark, {}), bpe.ranks_file()).collect() == []


def test_long_texts_are_returned_in_small_groups():
    batch = pd.DataFrame({"id": range(5), "text": ["a" * bpe.GROUP_CHARS, None, "b", "", "c"]})
    groups = [(ids.tolist(), len(texts)) for ids, texts in bpe.row_groups(iter([batch]))]
    assert groups == [([0], 1), ([1, 2, 3, 4], 4)]
