"""Removal of long word passages that an earlier document already holds.

Every window of ``window_words`` words is filed under its least k-mer hash, its anchor (a
minimizer); consecutive windows with one anchor form a path.  These buckets stand in for a de
Bruijn graph: no edges between k-mers are built or joined, so what is shuffled is a row per
path instead of one per word.  Only anchors that several documents share can hold a repeat.  A path that a
document with a smaller id holds word for word is settled as a whole; what remains of each
anchor are the branches, where documents part, and only where several remain are single
windows compared.  Spans carry the id of the document they repeat, and they are matched by
128-bit digests of their words, so equal digests verify the passage at its source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.common import cut, documents, row_key

WINDOW_WORDS = 50
KMER_WORDS = 20

# Odd base of the rolling hash over octets, its inverse modulo 2**64, and a final mixer.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
MIXER = np.uint64(0xD6E8FEB86659FD93)
OCTETS = np.array([xxhash.xxh64_intdigest(bytes([i])) for i in range(256)], dtype=np.uint64)


class Powers:
    """Powers of the rolling hash's base and of its inverse, grown as texts need them."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, size: int) -> None:
        if size > len(self.up):
            size = 1 << size.bit_length()
            for name, base in (("up", BASE), ("down", BASE_INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))


POWERS = Powers()


class Words:
    """The words of a text joined by one space, with the offsets where they begin and end."""

    def __init__(self, text: str | None):
        words = (text or "").encode("utf-8", "replace").split()
        self.joined = b" ".join(words)
        self.count = len(words)
        self.after = np.cumsum([len(word) + 1 for word in words], dtype=np.int64)
        self.start = self.after - np.array([len(word) + 1 for word in words], dtype=np.int64)

    def slice(self, first: int, last: int) -> bytes:
        """Words ``first`` to ``last``, the end exclusive."""
        return self.joined[self.start[first]:self.after[last - 1] - 1]

    def kmer_hashes(self, size: int) -> np.ndarray:
        """A hash of every ``size`` consecutive words."""
        octets = np.frombuffer(self.joined + b" ", dtype=np.uint8)
        POWERS.reach(len(octets) + 1)
        sums = np.zeros(len(octets) + 1, dtype=np.uint64)
        np.cumsum(OCTETS[octets] * POWERS.up[:len(octets)], out=sums[1:])
        start = self.start[:self.count - size + 1]
        mixed = (sums[self.after[size - 1:]] - sums[start]) * POWERS.down[start]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * MIXER
        return (mixed ^ (mixed >> np.uint64(29))).view(np.int64)


def paths(text: str | None, window: int, kmer: int) -> list[tuple[int, bytes, int, int]]:
    """``(anchor, digest, first window, windows)`` of each run of windows with one anchor."""
    words = Words(text)
    if words.count < window:
        return []
    hashes = words.kmer_hashes(kmer)
    near = np.lib.stride_tricks.sliding_window_view(hashes, window - kmer + 1)
    anchor = near.argmin(axis=1) + np.arange(len(near))
    first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    size = np.diff(np.append(first, len(anchor)))
    digest = xxhash.xxh3_128_digest
    return [(a, digest(words.slice(f, f + n + window - 1)), f, n) for a, f, n in
            zip(hashes[anchor[first]].tolist(), first.tolist(), size.tolist())]


def _table(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns)


def repeated_spans(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window_words: int = WINDOW_WORDS) -> DataFrame:
    """``(key, first, last, source_id)``: word spans of a row whose every window of
    ``window_words`` words also starts in the document ``source_id``, whose id is smaller.

    ``key`` is the row's 64-bit key (see ``common.row_key``), ``last`` is exclusive.  Spans
    of a row may overlap; together they cover all such windows.  Rows with null ids neither
    repeat nor are repeated.
    """
    kmer = min(KMER_WORDS, window_words)
    keyed = df.select(row_key(id_col, text_col).alias("key"), F.col(id_col).cast("long")
                      .alias("id"), F.col(text_col).alias("text"))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _table([(key, int(i), *path) for key, i, text in
                          zip(batch["key"], batch["id"], batch["text"])
                          for path in paths(text, window_words, kmer)],
                         ["key", "id", "anchor", "digest", "first", "windows"])

    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = xxhash.xxh3_128_digest
        for batch in batches:
            out = []
            for key, i, text, runs in zip(batch["key"], batch["id"], batch["text"],
                                          batch["runs"]):
                words = Words(text)
                out += [(key, int(i), digest(words.slice(at, at + window_words)), at)
                        for run in runs
                        for at in range(run["first"], run["first"] + run["windows"])]
            yield _table(out, ["key", "id", "digest", "first"])

    def shared(rows: DataFrame) -> DataFrame:
        """The rows whose anchor occurs in at least two documents."""
        several = rows.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b"))
        return rows.join(several.where("a < b").select("anchor"), "anchor", "left_semi")

    def sourced(rows: DataFrame) -> DataFrame:
        """The rows with the smallest id that has the same digest."""
        return rows.join(rows.groupBy("digest").agg(F.min("id").alias("source_id")), "digest")

    found = keyed.where("id is not null").mapInPandas(
        split, "key long, id long, anchor long, digest binary, first int, windows int")
    settled = cut(sourced(cut(shared(found))))
    branches = shared(settled.where("source_id = id"))
    wanted = branches.groupBy("key").agg(
        F.collect_set(F.struct("first", "windows")).alias("runs"))
    # Not cut here: in one job with the removal, the texts are shuffled by key only once.
    windows = keyed.join(wanted, "key").select("key", "id", "text", "runs").mapInPandas(
        single, "key long, id long, digest binary, first int")
    whole = settled.where("source_id < id").select(
        "key", "first", (F.col("first") + F.col("windows") + window_words - 1).alias("last"),
        "source_id")
    return whole.union(sourced(windows).where("source_id < id").select(
        "key", "first", (F.col("first") + window_words).alias("last"), "source_id"))


def remove_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window_words: int = WINDOW_WORDS) -> DataFrame:
    """``(id, n_words, n_removed, kept)`` per row: its words less those in repeated spans.

    Words are split at spaces and ASCII control white space and joined by one space in
    ``kept``.  Null, empty and short texts lose nothing.  Repeated rows share an id, so they
    don't count as each other's source.  An empty table gives an empty result.
    """
    spans = repeated_spans(df, id_col, text_col, window_words)
    per_row = spans.groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    keyed = df.select(row_key(id_col, text_col).alias("key"), F.col(id_col).cast("long")
                      .alias("id"), F.col(text_col).alias("text"))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for i, text, found in zip(batch["id"], batch["text"], batch["spans"]):
                words = (text or "").encode("utf-8", "replace").split()
                stay = np.ones(len(words), dtype=bool)
                for span in found if found is not None else []:
                    stay[span["first"]:span["last"]] = False
                kept = [words[at] for at in np.flatnonzero(stay).tolist()]
                out.append((i, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield _table(out, ["id", "n_words", "n_removed", "kept"])

    return keyed.join(per_row, "key", "left").select("id", "text", "spans").mapInPandas(
        keep, "id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those removed as repeats of 50 words, and what stays, digested."""
    return remove_repeats(documents(spark, folder)).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed",
        F.sha2("kept", 256).alias("kept_sha256"))
