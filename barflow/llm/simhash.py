"""Near-duplicate documents by SimHash fingerprints, compared around the words of a covering code.

A document's fingerprint has a bit set where over half of its word shingles' hashes
have it set; documents link when their fingerprints differ in few bits.  To find such
pairs without comparing all, the 64 bits are cut in two halves: fingerprints that differ
in at most two bits differ in at most one bit of one half.  In each half, the words of a
perfect one-error code serve as anchors: every half lies within one bit of exactly one
anchor (the covering radius).  A fingerprint is placed at its nearest anchor and also
replicated to every anchor within radius plus threshold, so a linked pair always meets
at the anchor of one of them, where the two are compared in full.

Equal fingerprints are gathered before the comparison, so any number of copies costs one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.common import ROW, cut, documents, row_key
from barflow.llm.components import components

# A half's share of the fingerprint, less its top bit: the length of the one-error code.
CODE_BITS = 31
MAX_BITS = 2

OCTET_OFFSETS = np.arange(8, dtype=np.uint16) * 256
# The eight bits, lowest first, of every octet value.
OCTET_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1,
                           bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text; zero for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], 42) for s, e in
                       zip(starts[:len(words) - width + 1].tolist(),
                           (ends[width - 1:] - 1).tolist())], dtype=np.uint64)
    # Octet values are counted per octet of the hash, then weighed by the bits that they hold.
    octets = hashes.view(np.uint8).reshape(-1, 8) + OCTET_OFFSETS
    values = np.bincount(octets.ravel(), minlength=2048).reshape(8, 256)
    bits = np.packbits(2 * (values @ OCTET_BITS).ravel() > len(hashes), bitorder="little")
    return int(bits.view(np.uint64)[0])


def fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``(id, key, fingerprint)`` per row: its 64-bit row key and its fingerprint, signed."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch["text"]],
                              dtype=np.uint64)
            yield batch[["id", "key"]].assign(fingerprint=prints.view(np.int64))

    return df.select(F.col(id_col).cast("long").alias("id"),
                     row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
                     ).mapInPandas(run, "id long, key long, fingerprint long")


def _syndrome(half: np.ndarray) -> np.ndarray:
    """The position (1 to 31) whose flip leads to the nearest anchor, or 0 at an anchor."""
    found = np.zeros(len(half), dtype=np.int64)
    for position in range(1, CODE_BITS + 1):
        found ^= ((half >> (position - 1)) & 1) * position
    return found


def _flip(half: np.ndarray, position: np.ndarray) -> np.ndarray:
    return half ^ np.where(position > 0, 1 << np.maximum(position - 1, 0), 0)


def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each fingerprint's anchors: its nearest one (``home``) and all within two bits."""
    for batch in batches:
        prints = batch["fingerprint"].to_numpy(dtype=np.int64)
        out = []
        for side in (0, 1):
            half = (prints >> (32 * side)) & ((1 << CODE_BITS) - 1)
            error = _syndrome(half)
            nearest = _flip(half, error)
            out.append((side, nearest, prints, True))
            out.append((side, nearest, prints, False))
            for position in range(1, CODE_BITS + 1):
                # Two flips reach an anchor when their positions combine to the error.
                other = position ^ error
                pick = (error > 0) & (other > position)
                one = np.full(pick.sum(), position)
                out.append((side, _flip(_flip(half[pick], one), other[pick]), prints[pick], False))
        yield pd.DataFrame({
            "anchor": np.concatenate([(a << 1) | side for side, a, _, _ in out]),
            "fingerprint": np.concatenate([p for _, _, p, _ in out]),
            "home": np.concatenate([np.full(len(p), h) for _, _, p, h in out]),
        })


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of different fingerprints within ``max_bits`` (at most two) bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    placed = distinct.select("fingerprint").mapInPandas(
        anchors, "anchor long, fingerprint long, home boolean")
    home = placed.where("home").select("anchor", F.col("fingerprint").alias("a"))
    near = placed.where("not home").select("anchor", F.col("fingerprint").alias("b"))
    # Spark's size estimate leaves out the copies per anchor and would have them broadcast.
    met = home.hint("merge").join(near, "anchor").where(
        (F.col("a") < F.col("b"))
        & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    return met.select("a", "b").distinct()


def _grouped(df: DataFrame, id_col: str, text_col: str, shingle_words: int,
             max_bits: int) -> tuple[DataFrame, DataFrame]:
    """``(id, key, fingerprint)`` per row, and ``(fingerprint, root)`` per fingerprint."""
    prints = cut(fingerprints(df, id_col, text_col, shingle_words))
    distinct = prints.select("fingerprint").distinct()
    groups = components(linked_fingerprints(distinct, max_bits), "a", "b")
    return prints, distinct.join(
        groups, distinct["fingerprint"] == groups["vertex"], "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("root"))


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """``(id, fingerprint, component_id)`` per row of ``df``.

    ``component_id`` is the smallest id reachable over links of at most ``max_bits``
    differing bits.  Texts that are null, empty or blank share the fingerprint zero and
    link like any other.  A row with a null id gets a component but never names one; a
    component without any id has a null name.  Repeated rows each return a row.  An empty
    table gives an empty result.
    """
    prints, roots = _grouped(df, id_col, text_col, shingle_words, max_bits)
    least = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    rooted = roots.join(least, "fingerprint")
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    labels = rooted.join(named, "root").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("id", "fingerprint", "component_id")


def one_per_group(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``df`` that stay when each near-duplicate group keeps one.

    The row with the smallest id stays, rows without id coming last; a row repeated
    exactly stays once.
    """
    prints, roots = _grouped(df, id_col, text_col, shingle_words, max_bits)
    order = F.struct(F.col("id").isNull().alias("none"), "id", "key")
    kept = (prints.groupBy("fingerprint").agg(F.min(order).alias("first"))
            .join(roots, "fingerprint").groupBy("root").agg(F.min("first").alias("first"))
            .select(F.col("first.key").alias("key")))
    carried = df.select(F.struct("*").alias(ROW), row_key(id_col, text_col).alias("key"))
    return carried.join(kept, "key", "left_semi").dropDuplicates(["key"]).select(f"{ROW}.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group: three-word shingles, two bits."""
    groups = near_duplicates(documents(spark, folder))
    return groups.select(F.col("id").alias("doc_id"),
                         F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         "component_id")
