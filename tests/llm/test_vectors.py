"""Top-k search and near-duplicate vectors against all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from barflow.llm import embedding_dedup, topk
from barflow.tables import load


def plain_top(vectors: dict, queries, k):
    out = set()
    for q in queries:
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])}
    return out


@pytest.mark.parametrize("k", [1, 5, 40])
def test_top_k_with_ties_and_odd_rows(spark, k, monkeypatch):
    monkeypatch.setattr(topk, "VECTOR_BLOCK", 7)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 3)
    draw = np.random.default_rng(3)
    vectors = {i: draw.integers(-3, 4, 8).astype(float).tolist() for i in range(30)}
    vectors[31] = vectors[4]
    odd = [(100, None), (101, [math.nan] * 8), (102, [None] * 8), (103, [math.inf] * 8),
           (None, vectors[1]), (104, []), (5, vectors[5])]
    df = spark.createDataFrame([*vectors.items(), *odd], "id long, vector array<double>")
    queries = df.where("id % 5 = 0 or id is null")
    got = {tuple(r) for r in topk.top_k(df, queries, k).collect()}
    assert got == plain_top(vectors, [i for i in vectors if i % 5 == 0], k)
    assert topk.top_k(df.limit(0), queries, k).collect() == []
    assert topk.top_k(df, queries.limit(0), k).collect() == []


def test_stored_embeddings_top_k(spark, small):
    vectors = {r["vec_id"]: np.floor(256 * np.array(r["embedding"]))
               for r in load(spark, small, "embeddings").collect()}
    got = {(r["query_id"], r["rank"], r["vec_id"], r["score"])
           for r in topk.nearest_vectors(spark, small).collect()}
    assert got == plain_top(vectors, [i for i in vectors if i % 50 == 0], 5)


def plain_links(vectors: dict, least=0.9):
    ids = sorted(vectors)
    unit = np.array([np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in ids])
    links = unit @ unit.T >= least
    np.fill_diagonal(links, False)
    group = np.arange(len(ids))
    while True:
        near = np.minimum(group, np.where(links, group[None, :], len(ids)).min(axis=1))
        if (near == group).all():
            return {i: (int(links[n].sum()), ids[group[n]]) for n, i in enumerate(ids)}
        group = near


def test_near_duplicates_find_nine_of_ten_links(spark, medium, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 64)
    df = load(spark, medium, "embeddings")
    want = plain_links({r["vec_id"]: r["embedding"] for r in df.collect()})
    rows = embedding_dedup.vector_groups(spark, medium).collect()
    assert len(rows) == len(want)
    assert all(r["n_links"] <= want[r["vec_id"]][0] for r in rows)
    assert sum(r["n_links"] for r in rows) >= 0.9 * sum(n for n, _ in want.values())
    assert all(r["kept"] == (r["component_id"] == r["vec_id"]) for r in rows)
    same = sum(r["component_id"] == want[r["vec_id"]][1] for r in rows)
    assert same >= 0.95 * len(rows)


def test_links_just_above_the_least_cosine_with_most_pivots(spark, monkeypatch):
    draw = np.random.default_rng(6)

    def unit(rows):
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    pivots = unit(draw.normal(size=(embedding_dedup.MAX_PIVOTS, 64)))
    monkeypatch.setattr(embedding_dedup, "pivots", lambda vectors, rows: pivots)
    one, other = unit(draw.normal(size=(1000, 64))), draw.normal(size=(1000, 64))
    across = unit(other - (other * one).sum(axis=1, keepdims=True) * one)
    cosine = draw.uniform(0.901, 0.91, size=(1000, 1))
    both = np.concatenate([one, cosine * one + np.sqrt(1 - cosine ** 2) * across]).tolist()
    df = spark.createDataFrame(list(enumerate(both)), "vec_id long, embedding array<double>")
    want = sum(n for n, _ in plain_links(dict(enumerate(both))).values())
    counts, _ = embedding_dedup.link_vectors(df)
    assert want >= 1900
    assert 0.95 * want <= sum(r["n_links"] for r in counts.collect()) <= want


def test_one_large_group_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 50)
    draw = np.random.default_rng(4)
    centre = draw.normal(size=16)
    vectors = {i: (centre + draw.normal(size=16) * 0.01).tolist() for i in range(300)}
    odd = [(900, None), (901, [0.0] * 16), (902, [math.nan] * 16), (None, vectors[0]),
           (7, vectors[7])]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    rows = embedding_dedup.near_duplicate_vectors(df).collect()
    assert len(rows) == 305
    by_id = {r["id"]: r for r in rows}
    assert {by_id[i]["component_id"] for i in vectors} == {0}
    assert sum(by_id[i]["n_links"] for i in vectors) >= 0.9 * 300 * 299
    assert all(by_id[i]["n_links"] == 0 and by_id[i]["kept"] for i in (900, 901, 902))
    assert by_id[None]["component_id"] is None and by_id[None]["kept"]
    assert embedding_dedup.near_duplicate_vectors(df.limit(0)).collect() == []
