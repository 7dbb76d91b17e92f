"""Connected components of a large edge list, by alternating star contractions.

Each round links every vertex's larger neighbours to its smallest neighbour (large
star), then every vertex's smaller neighbours to the smallest of them (small star).
The edge list shrinks to one star per component in a number of rounds that grows
with the logarithm of the longest path.  All steps are aggregates and joins; no
component is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.common import cut


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One contraction of undirected edges held as ``(u, v)`` with ``u > v``."""
    if large:
        near = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        near = edges
    least = near.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    joined = near.join(least, "u")
    if large:
        out = joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        out = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            least.select("u", F.col("m").alias("v")))
    return out.where("u > v").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")),
                           F.sum(F.xxhash64("u", "v") % 1000003)).first())


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(vertex, component)`` for every vertex of an edge, the component being its least vertex.

    ``a`` and ``b`` are the columns of the edges' ends (long).  Edges with a null end and
    loops link nothing.  Vertices without edges are not returned.
    """
    current = cut(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                  .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
                  .distinct())
    before = _state(current)
    while before[0]:
        current = cut(_star(_star(current, large=True), large=False))
        after = _state(current)
        if after == before:
            break
        before = after
    return current.select(F.col("u").alias("vertex"), F.col("v").alias("component")).union(
        current.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct())
