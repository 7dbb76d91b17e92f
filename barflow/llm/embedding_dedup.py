"""Near-duplicate embeddings through an index of pivot permutations.

Reference vectors, the pivots, are drawn from the table.  Each vector is described by its
nearest pivots, in order, and filed in the inverted list of each of them.  Vectors that
share one are compared by cosine: the more pivots there are, the fewer two near vectors share,
so asking for several would lose links as the table grows.  A pair counts in the list of its
first shared pivot only, so links are counted once.

Lists are cut into blocks, and pairs of blocks are compared as matrices; what leaves a
task is a count per vector and a spanning forest of the block's links, never the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.common import cut, embeddings
from barflow.llm.components import components
from barflow.llm.topk import whole_vectors

# Most pivots drawn, and so the largest number of vectors that the driver holds.
MAX_PIVOTS = 4096
NEAREST = 6
BLOCK = 2048
# Cosine from which two pivots count as one.
APART = 0.7


def _forest(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of a spanning forest of the graph with the boolean adjacency matrix ``links``."""
    size = len(links)
    new = np.ones(size, dtype=bool)
    child, parent = [], []
    for root in np.flatnonzero(links.any(axis=1)).tolist():
        if not new[root]:
            continue
        new[root] = False
        front = np.array([root])
        while len(front):
            reached = np.flatnonzero(links[front].any(axis=0) & new)
            new[reached] = False
            child.append(reached)
            parent.append(np.full(len(reached), root))
            front = reached
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *child]), np.concatenate([none, *parent])


def pivots(vectors: DataFrame, rows: int) -> np.ndarray:
    """About four times the square root of ``rows`` unit vectors, the same at every run.

    Of those within ``APART`` of each other the first stays: a large group of near copies would
    otherwise supply many pivots, whose order says nothing about its members.
    """
    wanted = min(MAX_PIVOTS, max(8, 4 * math.isqrt(rows)))
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(wanted).select("vector").collect()
    found = np.array([r["vector"] for r in drawn])
    near = found @ found.T >= APART
    stay = np.ones(len(found), dtype=bool)
    for at in range(len(found)):
        if stay[at]:
            stay[at + 1:] &= ~near[at, at + 1:]
    return found[stay]


def link_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 least: float = 0.9) -> tuple[DataFrame, DataFrame]:
    """Links per vector, ``(id, n_links)``, and edges ``(a, b)`` that connect what is linked.

    ``df`` has one row per id and vectors of one length.
    """
    fine = whole_vectors(df, id_col, vector_col)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    unit = cut(fine.withColumn("norm", norm).where("norm > 0").select(
        "id", F.transform("vector", lambda x: x / F.col("norm")).alias("vector")))
    rows = unit.count()
    spark = df.sparkSession
    if not rows:
        return (spark.createDataFrame([], "id long, n_links long"),
                spark.createDataFrame([], "a long, b long"))
    reference = spark.sparkContext.broadcast(pivots(unit, rows))
    kept = min(NEAREST, len(reference.value))

    def describe(batches):
        for batch in batches:
            near = np.stack(batch["vector"]) @ reference.value.T
            batch["nearest"] = list(np.argsort(-near, axis=1, kind="stable")[:, :kept])
            yield batch

    described = cut(unit.mapInPandas(
        describe, "id long, vector array<double>, nearest array<long>"))
    listed = described.withColumn("pivot", F.explode("nearest"))
    # One row per pivot: how many blocks its list is cut into.
    cuts = listed.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    own = listed.join(F.broadcast(cuts), "pivot").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    paired = own.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).select(
        "pivot", F.least("block", "other").alias("low"), F.greatest("block", "other")
        .alias("high"), "block", "id", "vector", "nearest")

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        pivot, low, high = key
        order = group.sort_values("block", kind="stable")
        ids = order["id"].to_numpy()
        first = int((order["block"] == low).sum())
        rows_a = slice(0, first)
        rows_b = slice(0, first) if low == high else slice(first, len(ids))
        vectors, nearest = np.stack(order["vector"]), np.stack(order["nearest"])
        links = vectors[rows_a] @ vectors[rows_b].T >= least
        if low == high:
            np.fill_diagonal(links, False)
        if links.any():
            marks = np.zeros((len(ids), len(reference.value)), dtype=np.float32)
            np.put_along_axis(marks, nearest, 1, axis=1)
            before = marks[:, :pivot]
            links &= before[rows_a] @ before[rows_b].T == 0
        counts = np.zeros(len(ids), dtype=np.int64)
        counts[rows_a] += links.sum(axis=1)
        if low != high:
            counts[rows_b] += links.sum(axis=0)
            square = np.zeros((len(ids), len(ids)), dtype=bool)
            square[rows_a, rows_b] = links
            square[rows_b, rows_a] = links.T
            links = square
        child, parent = _forest(links)
        linked = np.flatnonzero(counts)
        return pd.DataFrame({
            "a": np.concatenate([ids[linked], ids[child]]),
            "b": np.concatenate([ids[linked], ids[parent]]),
            "n": np.concatenate([counts[linked], np.zeros(len(child), dtype=np.int64)]),
        })

    found = cut(paired.groupBy("pivot", "low", "high").applyInPandas(
        compare, "a long, b long, n long"))
    return (found.where("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links")),
            found.where("a <> b").select("a", "b"))


def near_duplicate_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           least: float = 0.9) -> DataFrame:
    """``(id, n_links, component_id, kept)`` per row of ``df``.

    Vectors link when their cosine is ``least`` or more, computed in double precision, and
    the index retrieves the pair.  ``component_id`` is the smallest id reachable over links,
    ``kept`` marks the row that bears it.  Vectors that are null, zero or hold null or
    non-finite components link with nothing.  Rows with one id are one vector, the greatest;
    each returns a row.  Rows with a null id have a null component and are kept.  An empty
    table gives an empty result.
    """
    once = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
                     ).groupBy("id").agg(F.max("vector").alias("vector"))
    counts, edges = link_vectors(once, "id", "vector", least)
    groups = components(edges, "a", "b").withColumnRenamed("vertex", "id")
    return (df.select(F.col(id_col).cast("long").alias("id"))
            .join(counts, "id", "left").join(groups, "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links at a cosine of 0.9 or more, and the group that it falls in."""
    return near_duplicate_vectors(embeddings(spark, folder)).withColumnRenamed("id", "vec_id")
