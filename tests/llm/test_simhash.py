"""SimHash groups against all pairs compared one by one."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from barflow.llm import simhash
from barflow.tables import load
from tests.llm.rows import documents, odd_texts, table


def plain_fingerprint(text, width=3):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64)
               if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict, bits=2):
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= bits and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def check(df, texts):
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    groups = plain_groups(prints)
    got = {r["id"]: (r["fingerprint"] % 2**64, r["component_id"])
           for r in simhash.near_duplicates(df).collect()}
    assert got == {i: (prints[i], groups[i]) for i in texts}


def test_odd_texts(spark):
    texts = odd_texts()
    check(documents(spark, texts), texts)


def test_stored_documents(spark, small):
    df = load(spark, small, "documents")
    check(df, {r["doc_id"]: r["text"] for r in df.collect()})


@pytest.mark.parametrize("bits", [0, 1, 2])
def test_links_of_random_fingerprints(spark, bits):
    draw = np.random.default_rng(5)
    values = set(draw.integers(-2**63, 2**63, 60).tolist()) | {0, -1}
    for v in list(values):
        for flips in (1, 2, 3):
            w = v % 2**64
            for b in draw.choice(64, flips, replace=False):
                w ^= 1 << int(b)
            values.add(w - 2**64 if w >= 2**63 else w)
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {tuple(r) for r in simhash.linked_fingerprints(df, bits).collect()}
    assert got == {(a, b) for a in values for b in values
                   if a < b and ((a ^ b) % 2**64).bit_count() <= bits}


def test_one_document_of_each_group_stays(spark):
    texts = odd_texts()
    rows = [(i, t, i) for i, t in texts.items()] + [(6, texts[6], 0), (None, texts[6], 1),
                                                    (None, "alone among these texts", 2)]
    df = table(spark, rows, "doc_id long, text string, fingerprint long")
    kept = simhash.one_per_group(df)
    assert kept.columns == df.columns
    groups = plain_groups({i: plain_fingerprint(t) for i, t in texts.items()})
    assert sorted((r["doc_id"] is None, r["doc_id"]) for r in kept.collect()) == sorted(
        (False, i) for i in set(groups.values())) + [(True, None)]


def test_empty_table(spark):
    df = documents(spark, {})
    assert simhash.near_duplicates(df).collect() == []
    assert simhash.one_per_group(df).collect() == []


def test_copies_per_anchor_are_shuffled(spark):
    """Every fingerprint has many anchors: broadcast, they would fill the driver's memory."""
    links = simhash.linked_fingerprints(spark.range(100).select(F.col("id").alias("fingerprint")))
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert "BroadcastHashJoin" not in plan
