"""Held-out accuracy, restored disguises and odd tables."""

from __future__ import annotations

import pytest

from barflow.llm import toxicity
from barflow.tables import load
from tests.llm.rows import documents, odd_texts, table


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def scorer(spark, folder):
    return toxicity.learned_scorer(spark, folder, load(spark, folder, "documents"))


def test_held_out_labels(spark, folder, scorer):
    scored = toxicity.score(load(spark, folder, "documents"), scorer)
    rows = scored.where(toxicity.held_out("id")).join(
        load(spark, folder, "labels").withColumnRenamed("doc_id", "id"), "id").collect()
    flagged = [r["toxic"] for r in rows if r["score"] >= toxicity.THRESHOLD]
    toxic = sum(r["toxic"] for r in rows)
    assert toxic > 50
    assert sum(flagged) >= 0.9 * toxic and sum(flagged) >= 0.9 * len(flagged)


@pytest.mark.parametrize("disguised", ["m0r0n", "5tup1d", "1d10t", "trrrash", "i.d.i.o.t",
                                       "$tupid", "idiooooot", "i d i o t"])
def test_disguised_words_score_like_plain_ones(scorer, disguised):
    # A sentence made up for the test.
    assert scorer.score(f"what a {disguised} that was") >= toxicity.THRESHOLD
    assert scorer.score("what a day that was, 100 of 250 came") < toxicity.THRESHOLD


@pytest.mark.parametrize("insult", ["idiot", "i d i o t"])
def test_clean_words_around_a_toxic_passage_do_not_hide_it(scorer, insult):
    # Sentences made up for the test.
    clean = "what a day that was, 100 of 250 came " * 1500
    assert scorer.score(clean) < toxicity.THRESHOLD
    for before, after in ((clean, ""), ("", clean), (clean, clean)):
        text = f"{before} what a {insult} that was, you {insult} {after}"
        assert scorer.score(text) >= toxicity.THRESHOLD


def test_words_of_three_letters_count(spark):
    # "zog" is an insult made up for the test.
    clean = ["the day was long and we all went", "put the cup on the old oak table", "a dog ran by"]
    texts = {i: clean[i % 3] + (f" you zog number{i}" if i < 20 else f" near number{i}")
             for i in range(60)}
    labels = spark.createDataFrame([(i, int(i < 20)) for i in texts], "doc_id long, toxic int")
    taught = toxicity.train(documents(spark, texts), labels)
    for insult in ("zog", "ZOG!", "z0g", "z o g"):
        assert taught.score(f"you {insult} there") >= toxicity.THRESHOLD
    for word in ("dog", "zoology", "a b c"):
        assert taught.score(f"what a {word} it is") < toxicity.THRESHOLD


def test_odd_texts(spark, scorer):
    texts = odd_texts()
    df = documents(spark, texts)
    got = {r["id"]: r["score"] for r in toxicity.score(df, scorer).collect()}
    assert got.keys() == texts.keys() and all(0 <= s < toxicity.THRESHOLD for s in got.values())
    kept = toxicity.acceptable(df, scorer)
    assert kept.columns == df.columns and kept.count() == len(texts)


def test_odd_tables_and_no_labels(spark, scorer):
    rows = [(1, "some words", 1), (1, "some words", 1), (None, None, 2)]
    df = table(spark, rows, "doc_id long, text string, score int")
    assert toxicity.acceptable(df, scorer).count() == 3
    labels = spark.createDataFrame([(1, None), (2, 1), (None, 1)], "doc_id long, toxic int")
    untaught = toxicity.train(df, labels)
    assert toxicity.score(df, untaught).count() == 3
    none = toxicity.train(df.limit(0), labels.limit(0))
    assert toxicity.score(df.limit(0), none).collect() == []
