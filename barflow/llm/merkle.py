"""A Merkle manifest of a dataset: one digest that changes with any value of any row, and a
proof per row that ties it to that digest.

Rows are the leaves of one tree per group (a language, say), in the order of their ids, and
the groups' roots are the leaves of a tree above.  A node joins two neighbours; at the end of a
level it may hold one alone.  Every node covers an interval of leaf ranks.  Levels are
bucketed: a containment join attaches to each node the ancestor ``BAND`` levels up, whose
interval holds its own, and inside a bucket the parent's interval less the node's own is the
sibling's.  A bucket holds at most ``2 ** BAND`` nodes, however large the tree, and
billions of leaves need four joins instead of one per level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.common import cut, documents

BAND = 10
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH_TYPE = "array<struct<left: string, right: string>>"


def leaf_digest(*values: str | Column) -> Column:
    """SHA-256 over the values, each led by its length in bytes; null is told from any text."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and the siblings on its way up lead to."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(
        F.concat(beside["left"], node, beside["right"]), 256))


def proof_digest(path: Column) -> Column:
    """One digest of all siblings on the way up."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(
        beside["left"], beside["right"])), ""), 256)


def _ranked(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``df`` with each row's ``rank`` in its group, from 0, and the group's ``leaves``.

    Rows are dealt out by ranges, so a group of any size is ranked by many tasks.
    """
    placed = cut(df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                 .withColumn("_part", F.spark_partition_id())
                 .withColumn("_at", F.monotonically_increasing_id()))
    # One row per group and task.
    parts = placed.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(
        F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    own = Window.partitionBy("_group")
    before = F.sum("_rows").over(own.orderBy("_of")) - F.col("_rows")
    shifts = parts.select("_group", "_of", (before - F.col("_first")).alias("_shift"),
                          F.sum("_rows").over(own).alias("leaves"))
    return placed.join(shifts, (F.col("_part") == F.col("_of"))
                       & F.col(group).eqNullSafe(F.col("_group"))).select(
        *df.columns, (F.col("_at") + F.col("_shift")).alias("rank"), "leaves")


def _paired(tier: Column) -> Column:
    """The digests one level up."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(tier) - 1) / 2).cast("int")),
                       lambda i: F.sha2(F.concat(F.get(tier, i * 2), F.coalesce(
                           F.get(tier, i * 2 + 1), F.lit(""))), 256))


def _bucketed(nodes: DataFrame, band: int) -> DataFrame:
    """Nodes gathered under the ancestor that covers them ``BAND`` levels up, with the tiers of
    digests between them."""
    rows = nodes.groupBy("tree", F.shiftright("first", BAND * (band + 1)).alias("bucket")).agg(
        F.max("leaves").alias("leaves"),
        F.array_sort(F.collect_list(F.struct("first", "digest", "item"))).alias("nodes"))
    depth = F.when(F.col("leaves") > 1, F.length(F.bin(F.col("leaves") - 1))).otherwise(0)
    levels = F.greatest(F.least(depth - BAND * band, F.lit(BAND)), F.lit(0))
    return cut(rows.withColumn("tiers", F.aggregate(
        F.slice(F.sequence(F.lit(1), F.lit(BAND)), F.lit(1), levels),
        F.array(F.transform("nodes", lambda node: node["digest"])),
        lambda tiers, _: F.concat(tiers, F.array(_paired(F.element_at(tiers, -1)))))))


def _beside(tier: Column, at: Column) -> Column:
    """What the parent's interval holds left and right of the node's own."""
    odd = at % 2 == 1
    return F.struct(F.when(odd, F.get(tier, at - 1)).otherwise("").alias("left"),
                    F.when(odd, "").otherwise(F.coalesce(F.get(tier, at + 1), F.lit("")))
                    .alias("right"))


def _bands(leaves: DataFrame) -> list[DataFrame]:
    """The buckets of every band of levels, from the leaves up to one node per tree."""
    nodes, bands = leaves.withColumnRenamed("rank", "first"), []
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    while not bands or most > 1 << (BAND * len(bands)):
        bands.append(_bucketed(nodes, len(bands)))
        nodes = bands[-1].select(
            "tree", "leaves", F.shiftleft("bucket", BAND * len(bands)).alias("first"),
            F.element_at("tiers", -1)[0].alias("digest"), F.lit(None).cast("int").alias("item"))
    return bands


def _descend(bands: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their way up; ``tops`` holds ``tree, path, root, subroot`` per tree."""
    above = tops.select(F.col("tree").alias("_tree"), F.lit(0).cast("long").alias("_bucket"),
                        F.col("path").alias("_path"), "root", "subroot")
    for band in reversed(range(len(bands))):
        held = bands[band].join(above, (F.col("bucket") == F.col("_bucket"))
                                & F.col("tree").eqNullSafe(F.col("_tree")))
        between = F.slice("tiers", F.lit(1), F.size("tiers") - 1)
        found = held.select("tree", "root", "subroot", F.inline(F.transform(
            "nodes", lambda node, at: F.struct(
                node["first"].alias("first"), node["digest"].alias("digest"),
                node["item"].alias("item"), F.concat(F.transform(
                    between, lambda tier, level: _beside(tier, F.call_function(
                        "shiftright", at, level))), F.col("_path")).alias("path")))))
        above = found.select(
            F.col("tree").alias("_tree"), F.shiftright("first", BAND * band).alias("_bucket"),
            F.col("path").alias("_path"), "root", "subroot")
    return found


def proofs(df: DataFrame, digest: Column, tree_col: str = "lang", id_col: str = "doc_id",
           keep: tuple[str, ...] = ()) -> DataFrame:
    """Per row: ``item`` (its id and the columns in ``keep``), ``leaf``, ``path``, ``subroot``
    and ``root``.

    ``path`` lists, from the leaf up to the root, what each parent holds left and right of the
    node; see :func:`fold`.  ``digest`` gives a row's leaf.  Rows with a null ``tree_col`` form
    a tree of their own, which comes first.  Null ids come first in their tree; rows with equal
    ids stand in the order of their digests, so the root never depends on the order of the
    input.  A tree of one leaf has that leaf as root.  An empty table gives an empty result.
    """
    leaves = cut(df.select(F.col(tree_col).alias("tree"), F.col(id_col).alias("id"),
                           digest.alias("digest"), F.struct(id_col, *keep).alias("item")))
    bands = _bands(_ranked(leaves, "tree", ["id", "digest"]).drop("id"))
    subroots = bands[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("item"),
                                F.element_at("tiers", -1)[0].alias("digest"))
    upper = _bands(_ranked(subroots, "tree", ["item"]))
    roots = upper[-1].select("tree", F.array().cast(PATH_TYPE).alias("path"), F.element_at(
        "tiers", -1)[0].alias("root"), F.lit(None).cast("string").alias("subroot"))
    tops = cut(_descend(upper, roots).select(
        F.col("item").alias("tree"), "path", "root", F.col("digest").alias("subroot")))
    return _descend(bands, tops).select("item", F.col("digest").alias("leaf"), "path", "subroot",
                                        "root")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in the dataset's manifest, and whether a row that may have been
    altered since still leads to the root.

    The altered rows are a drill: where 7 divides a checksum of the id, ``n_chars`` is one more
    than when the manifest was made.
    """
    docs = documents(spark, folder)
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    claimed = docs.withColumn("claimed", F.when(altered, leaf_digest(
        *[F.col(c) + 1 if c == "n_chars" else c for c in FIELDS])))
    found = proofs(claimed, leaf_digest(*FIELDS), keep=("claimed",))
    folded = fold(F.coalesce("item.claimed", "leaf"), F.col("path"))
    return found.select(
        F.col("item.doc_id").alias("doc_id"), "leaf", "subroot", "root",
        proof_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
