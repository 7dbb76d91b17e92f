"""Groups the spelling variants of a corpus's words under their usual forms.

The vocabulary is a trie kept as a table: a node is the beginning of a word, with the letters
that follow it.  A frontier of ``(word, node, rest)`` states walks it level by level, each level
a join with that level's nodes only.  A state arises where a letter of the word is left out or
replaced, and ends where its rest is spent at the end of another word: its neighbour.

Words are spelled forwards and backwards, and each way only their second half is altered.
There the trie hardly branches, so states stay few, and no node near the root gathers the
states of all words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.common import cut, documents
from barflow.session import new_workspace

LEAST_LETTERS = 6
LEAST_COUNT = 5
# A form is at least this many times as frequent as its variant.
RATIO = 5
# Longer words, mostly strings that aren't language, are compared by hashes instead.
TRIE_LETTERS = 40
# Of every so many occurrences, about one loses a letter in a corpus with planted slips.
SLIP_EVERY = 199

# In Latin-1 letters are A-Z, a-z and everything from C0 on; A-Z count as a-z.
LETTER_BYTES = bytes(i + 32 if 65 <= i <= 90 else i if 97 <= i <= 122 or i >= 0xC0 else 32
                     for i in range(256))


def _slipped(word: bytes, begun: int, every: int) -> bytes:
    """The word without one letter where ``every`` divides its checksum, begun with the row's."""
    check = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), begun)
    if check % every:
        return word
    at = check % len(word)
    return word[:at] + word[at + 1:]


def word_counts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                least_letters: int = LEAST_LETTERS, slip_every: int | None = None) -> DataFrame:
    """``(word, n)``: how often each word of at least ``least_letters`` letters occurs.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased.  Null
    texts have none.  With ``slip_every`` about one in so many pairs of row and word loses a
    letter first, always the same one, which gives a corpus with known slips.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total: Counter = Counter()
            for name, text in zip(batch["id"], batch["text"]):
                own = Counter((text or "").encode("latin-1", "replace").translate(LETTER_BYTES)
                              .split())
                begun = zlib.crc32(f"{name or ''}:".encode())
                for word, n in own.items():
                    if len(word) >= least_letters:
                        total[_slipped(word, begun, slip_every) if slip_every else word] += n
            kept = [(w.decode("latin-1"), n) for w, n in total.items() if len(w) >= least_letters]
            yield pd.DataFrame(kept, columns=["word", "n"])

    return df.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")) \
        .mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _spelled(words: DataFrame) -> DataFrame:
    """Each word forwards (after ``>``) and backwards (after ``<``), ``half`` being the level
    from which it is altered."""
    letters = F.length("word")
    return words.select(F.inline(F.array(
        *[F.struct(way.alias("word"), half.alias("half")) for way, half in (
            (F.concat(F.lit(">"), "word"), F.floor(letters / 2)),
            (F.concat(F.lit("<"), F.reverse("word")), F.ceil(letters / 2)))])))


def _trie(spelled: DataFrame, path: str) -> DataFrame:
    """``(level, node, letters)``, stored by level; an empty letter marks the end of a word."""
    level = F.explode(F.sequence(F.col("half"), F.length("word").cast("long") - 1))
    least = spelled.agg(F.min("half")).first()[0]
    every = spelled.withColumn("half", F.lit(least)).select("word", level.alias("level"))
    nodes = every.select("level", F.expr("left(word, level + 1)").alias("node"),
                         F.expr("substr(word, level + 2, 1)").alias("letter"))
    nodes.groupBy("level", "node").agg(F.collect_set("letter").alias("letters")) \
        .repartition("level", F.pmod(F.xxhash64("node"), F.lit(16))) \
        .write.partitionBy("level").parquet(path)
    return spelled.sparkSession.read.schema(
        "node string, letters array<string>, level long").parquet(path)


def _walked(words: DataFrame) -> DataFrame:
    """Pairs of neighbours among words of at most ``TRIE_LETTERS`` letters, found in the trie."""
    spelled = cut(_spelled(words))
    first, last = spelled.agg(F.min("half"), F.max(F.length("word")) - 1).first()
    if first is None:
        return words.select("word", F.col("word").alias("near")).where("false")
    trie = _trie(spelled, new_workspace(words.sparkSession, "trie"))
    state = "word", "node", "rest", "replaced"
    frontier, found = None, []
    for level in range(first, last + 1):
        altered = spelled.where((F.col("half") <= level) & (F.length("word") > level + 1)).select(
            "word", F.substring("word", 1, level + 1).alias("node"),
            F.substring("word", level + 2, 1).alias("replaced"),
            F.expr(f"substr(word, {level + 3})").alias("rest"))
        # Of a run of equal letters only the last is left out: the result is the same.
        without = altered.where(F.col("replaced") != F.substring("rest", 1, 1)).withColumn(
            "replaced", F.lit(None).cast("string"))
        states = altered.select(*state).union(without.select(*state))
        if frontier is not None:
            states = states.union(frontier.select(*state))
        # A letter is only replaced by later ones; the other word finds the rest.
        follows = F.when(F.col("replaced").isNull(), F.filter(
            "letters", lambda c: c == F.substring("rest", 1, 1))).otherwise(
            F.filter("letters", lambda c: c > F.col("replaced")))
        reached = cut(states.join(trie.where(F.col("level") == level), "node").select(
            "word", "node", "rest", "replaced", F.explode(follows).alias("letter")).select(
            "word", F.concat("node", "letter").alias("node"), "letter", F.when(
                F.col("replaced").isNull(), F.expr("substr(rest, 2)")).otherwise(F.col("rest"))
            .alias("rest"), F.lit(None).cast("string").alias("replaced")))
        found.append(reached.where("letter = ''").select("word", "node"))
        frontier = reached.where("letter <> ''")

    def plain(c: str) -> Column:
        return F.when(F.col(c).startswith(">"), F.expr(f"substr({c}, 2)")).otherwise(
            F.reverse(F.expr(f"substr({c}, 2)")))

    return reduce(DataFrame.union, found).select(plain("word").alias("word"),
                                                 plain("node").alias("near"))


def _gap_hashes(word: str) -> np.ndarray:
    """A hash of the word without its letter at every position, then one of the whole word."""
    codes = np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    power = np.full(len(codes), 0x9E3779B97F4A7C15, dtype=np.uint64)
    power[0] = 1
    power = np.cumprod(power, dtype=np.uint64)
    before, moved = np.zeros(len(codes) + 1, np.uint64), np.zeros(len(codes), np.uint64)
    np.cumsum(codes * power, out=before[1:])
    np.cumsum(codes[1:] * power[:-1], out=moved[1:])
    return np.append(before[:-1] + moved[-1] - moved, before[-1]).view(np.int64)


def _hashed(words: DataFrame) -> DataFrame:
    """Pairs of neighbours among long words: equal hashes without one letter, then compared."""
    def gaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, word in zip(batch["key"], batch["word"]):
                hashes = _gap_hashes(word)
                yield pd.DataFrame({"key": key, "at": np.arange(len(hashes)), "gap": hashes,
                                    "whole": np.arange(len(hashes)) == len(word)})

    keyed = cut(words.select(F.xxhash64("word").alias("key"), "word"))
    found = cut(keyed.mapInPandas(gaps, "key long, at long, gap long, whole boolean"))
    one, two = found.where("not whole").alias("a"), found.alias("b")
    pairs = one.join(two, (F.col("a.gap") == F.col("b.gap")) & F.when(
        F.col("b.whole"), True).otherwise(F.col("a.at") == F.col("b.at")) & (
        F.col("a.key") != F.col("b.key"))).select(
        F.col("a.key").alias("key"), F.col("b.key").alias("other"), F.col("a.at").alias("at"),
        F.col("b.whole").alias("whole"))
    compared = pairs.join(keyed, "key").join(keyed.select(
        F.col("key").alias("other"), F.col("word").alias("near")), "other")
    return compared.where(
        "left(word, at) = left(near, at) and "
        "substr(word, at + 2) = substr(near, at + if(whole, 1, 2))").select("word", "near")


def neighbours(words: DataFrame) -> DataFrame:
    """``(word, near)``, both ways round, for distinct words that differ by exactly one inserted,
    deleted or replaced letter.  Null and empty words have no neighbours."""
    words = words.where("word <> ''")
    short = _walked(words.where(F.length("word") <= TRIE_LETTERS))
    pairs = short.union(_hashed(words.where(F.length("word") >= TRIE_LETTERS)))
    return pairs.union(pairs.select("near", "word")).distinct()


def variant_forms(counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Per word of ``counts`` (``word, n``, each word once): its ``form``, the ``root`` that the
    forms lead to, ``n_near`` neighbours and the form's count ``form_n``.

    The form is the most frequent neighbour, the first in code-point order among equals, if it
    is at least ``ratio`` times as frequent as the word, else null.  A word without a form is
    its own root.  An empty table gives an empty result.
    """
    near = neighbours(counts.select("word")).join(
        counts.select(F.col("word").alias("near"), "n"), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best")["less"] >= ratio * F.col("n")
    formed = cut(counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best")["near"]).alias("form"),
        F.when(usual, -F.col("best")["less"]).alias("form_n")))
    links = formed.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow by the ratio with every step, so a few doublings reach the end of any chain.
    most, reach = formed.agg(F.max("n")).first()[0] or 0, 1
    while ratio ** reach <= most:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = cut(links.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root")))
        reach *= 2
    return formed.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The usual form of every frequent word of the documents, after planted slips."""
    counts = word_counts(documents(spark, folder), slip_every=SLIP_EVERY)
    return variant_forms(cut(counts.where(F.col("n") >= LEAST_COUNT)))
