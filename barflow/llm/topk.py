"""Exact top-k search by inner product, in three phases with one uniform threshold.

The components of all vectors are cut into slices, and each slice gives every query a list
of partial scores.  A score is the sum of its partial scores, each taken above the least one
that its list holds, so none is negative.

1. Every list sends its highest entries with their scores.  The k-th highest of these is a
   safe cutoff: k candidates reach it.
2. A candidate that stays below its even share of the cutoff in every list stays below the
   cutoff, so only list entries from there on are looked at.
3. The candidates seen are scored in full.

Vectors and queries meet in blocks of bounded size, and of each query's candidates at most k
leave a block, however many are alike.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.common import cut, embeddings

SLICES = 2
VECTOR_BLOCK = 4096
QUERY_BLOCK = 1024


def whole_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` of rows with an id and a vector of finite components only; empty
    vectors are left out."""
    values = F.col(vector_col).cast("array<double>")
    fine = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                    & (F.abs(x) != float("inf")))
    return df.select(F.col(id_col).cast("long").alias("id"), values.alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull()).where(fine)


def _blocks(vectors: DataFrame, queries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides with the number of a block pair, so that each query meets each vector once."""
    rows = max(1, -(-vectors.count() // VECTOR_BLOCK))
    cols = max(1, -(-queries.count() // QUERY_BLOCK))
    own = F.pmod(F.xxhash64("id"), F.lit(rows)) * cols
    vectors = vectors.withColumn("pair", F.explode(F.sequence(own, own + cols - 1)))
    queries = queries.withColumn("pair", F.explode(F.expr(
        f"transform(sequence(0L, {rows - 1}L), r -> r * {cols} + pmod(xxhash64(id, 1), {cols}))")))
    return vectors, queries


def _scored(vectors: DataFrame, queries: DataFrame, schema: str,
            entries: Callable[[pd.DataFrame, np.ndarray, list[np.ndarray]], Iterator[tuple]]
            ) -> DataFrame:
    """Run ``entries`` on the query rows, vector ids and every slice's partial scores of each block pair."""
    names = [column.split()[0] for column in schema.split(", ")]

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        none = pd.DataFrame(columns=names)
        if not len(left) or not len(right):
            return none
        ids = left["id"].to_numpy()
        partials = [query_part @ vector_part.T for query_part, vector_part in zip(
            np.array_split(np.stack(right["vector"]), SLICES, axis=1),
            np.array_split(np.stack(left["vector"]), SLICES, axis=1))]
        # A query is no candidate of its own.
        own = right["id"].to_numpy()[:, None] == ids[None, :]
        for partial in partials:
            partial[own] = -np.inf
        found = [pd.DataFrame(dict(zip(names, values)))
                 for values in entries(right, ids, partials)]
        return pd.concat(found) if found else none

    return vectors.groupBy("pair").cogroup(queries.groupBy("pair")).applyInPandas(run, schema)


def top_k(df: DataFrame, queries: DataFrame, k: int, id_col: str = "id",
          vector_col: str = "vector") -> DataFrame:
    """``(query_id, rank, id, score)``: each query's ``k`` highest inner products with other rows.

    Both tables hold whole numbers in ``vector_col``, of one length, small enough that sums of
    products stay below 2**53.  Ties go to the smaller id; a query with fewer than ``k``
    candidates returns all.  A row is no candidate of the query with its id.  Rows with a null
    id, or a vector that is null or holds null or non-finite components, take no part.  Rows
    repeated under one id count once, by their greatest vector.  An empty table gives an empty
    result.
    """
    once = cut(whole_vectors(df, id_col, vector_col).groupBy("id").agg(
        F.max("vector").alias("vector")))
    asked = cut(whole_vectors(queries, id_col, vector_col).groupBy("id").agg(
        F.max("vector").alias("vector")))
    vectors, wanted = _blocks(once, asked)

    def highest(rows, ids, partials):
        keep = min(k, len(ids))
        for number, partial in enumerate(partials):
            at = np.argpartition(partial, len(ids) - keep, axis=1)[:, len(ids) - keep:]
            score = sum(np.take_along_axis(other, at, axis=1) for other in partials)
            least = np.where(np.isinf(partial), np.inf, partial).min(axis=1)
            fine = ~np.isinf(score)
            query = np.broadcast_to(rows["id"].to_numpy()[:, None], at.shape)
            floor = np.broadcast_to(least[:, None], at.shape)
            yield query[fine], ids[at][fine], number, score[fine], floor[fine]

    lists = cut(_scored(vectors, wanted, "query_id long, id long, slice int, score double, "
                                         "least double", highest))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"))
    # Without k candidates nothing can be ruled out.
    cutoff = lists.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn(
        "n", F.row_number().over(order)).where(F.col("n") <= k).groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score")).alias("cutoff"))
    floors = lists.groupBy("query_id", "slice").agg(F.min("least").alias("least")).groupBy(
        "query_id").agg(F.sort_array(F.collect_list(F.struct("slice", "least"))).alias("floors"))
    lowest = F.aggregate("floors", F.lit(0.0), lambda total, f: total + f["least"])
    share = F.coalesce((F.col("cutoff") - lowest) / SLICES, F.lit(0.0))
    limits = floors.join(cutoff, "query_id").select(
        F.col("query_id").alias("id"),
        F.transform("floors", lambda f: f["least"] + share).alias("limits"))

    def sufficient(rows, ids, partials):
        limits = np.stack(rows["limits"])
        # Shares of the cutoff are rounded; the margin keeps an entry that equals its limit.
        limits -= 1e-6 * (1 + np.abs(limits))
        seen = np.zeros(partials[0].shape, dtype=bool)
        for number, partial in enumerate(partials):
            seen |= partial >= limits[:, number, None]
        query, vector = np.nonzero(seen)
        score = sum(partial[query, vector] for partial in partials)
        best = np.lexsort((ids[vector], -score, query))
        query, vector, score = query[best], vector[best], score[best]
        # Candidates of a query that k others of the block outrank can't be among its k best.
        leading = np.arange(len(query)) - np.searchsorted(query, query) < k
        yield (rows["id"].to_numpy()[query[leading]], ids[vector[leading]],
               score[leading].astype(np.int64))

    vectors, wanted = _blocks(once, asked.join(limits, "id"))
    scored = _scored(vectors, wanted, "query_id long, id long, score long", sufficient)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return scored.withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every 50th embedding with all others.

    Components are taken as whole 256ths, rounded down.
    """
    whole = whole_vectors(embeddings(spark, folder), "vec_id", "embedding").withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    return top_k(whole, whole.where("id % 50 = 0"), 5).withColumnRenamed("id", "vec_id")
