"""The pipeline's stages one after another on stored documents, and on a table of odd rows."""

from __future__ import annotations

import corpus_pipeline
from barflow.tables import load
from tests.llm.rows import SCHEMA, odd_texts, table


def test_stored_documents(spark, medium):
    docs = load(spark, medium, "documents")
    toxic = {r["doc_id"] for r in load(spark, medium, "labels").where("toxic = 1").collect()}
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, medium).checkpoint()
        if name != "byte_bpe":
            assert kept.columns == docs.columns
        if name == "toxicity":
            left = {r["doc_id"] for r in kept.select("doc_id").collect()}
            assert len(left & toxic) < 0.3 * len(toxic) and len(left) > 0.8 * before
        if name == "simhash_near_dedup":
            assert kept.count() > 0.7 * before
        docs = kept
    assert docs.where("n_tokens > 0").count() > 0.7 * before


def test_odd_and_empty_tables(spark, small):
    rows = [(i, t, None, None if i % 2 else "s", None) for i, t in odd_texts().items()]
    for some in (rows + rows[:3] + [(None,) * 5], []):
        found = table(spark, some, SCHEMA)
        for _, stage in corpus_pipeline.STAGES:
            found = stage(spark, found, small).checkpoint()
        assert bool(found.head(1)) == bool(some)
