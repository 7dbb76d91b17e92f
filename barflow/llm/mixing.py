"""Mixing text sources to target weights, in blocks of words.

Each source's documents, in an order drawn from their keys, form one stream of words that
is cut into blocks of fixed length.  A source's target fixes how many block slots the mix
gives it; each slot falls to an output shard at random, so a shard's counts by source are
a multinomial draw.  Slots take blocks through a pseudorandom permutation of the source's
block numbers, and are joined to the blocks by number.  Once all blocks of a source are
taken, the next slots take them again; no block is taken more often than the cap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.llm.common import ROW, WORD_PATTERN, cut, documents, row_key, with_text

BLOCK_WORDS = 128
SHARD_WORDS = 1_000_000
# Documents in one part of a source's stream, whose offsets are summed in one group.
PART_ROWS = 1_000
# A prime above any number of blocks: multiplying by it permutes block numbers.
STRIDE = 2305843009213693951


def source_targets(sizes: DataFrame, share: float, cap: float,
                   weights: Sequence[float]) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, size)`` rows.

    Sources in code point order, null last, take ``weights`` in turn and share ``share``
    times all sizes by weight.  No target exceeds ``cap`` times its source's size; what is
    over goes to the others by weight.  With sources in order of the share at which they
    reach their cap, those before the first that stays below it are capped.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit", F.col("source").asc_nulls_last())
    # One row per source from here on.
    weighed = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                               ((F.row_number().over(by_name) - 1) % len(weights) + 1)
                               .cast("int")))
    shared = (weighed.withColumn("most", F.col("source_size") * F.lit(float(cap)))
              .withColumn("limit", F.col("most") / F.col("weight"))
              .withColumn("capped", F.coalesce(F.sum("most").over(
                  by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(
                  by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
              .withColumn("all", F.sum("source_size").over(everything) * F.lit(float(share)))
              .withColumn("each", (F.col("all") - F.col("capped")) / F.col("open")))
    level = F.min(F.when(F.col("each") <= F.col("limit"), F.struct("limit", "each"))).over(
        everything)
    return shared.withColumn("level", level["each"]).select(
        "source", "source_size",
        F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
        .alias("target"))


def _streams(rows: DataFrame) -> DataFrame:
    """``rows`` with the offset of each row's first word in its source's stream."""
    parts = max(1, rows.count() // PART_ROWS)
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("key", F.lit(1)), F.lit(parts)))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy("source", "part").agg(F.sum("size").alias("part_size")).select(
        F.col("source").alias("s"), F.col("part").alias("p"),
        F.coalesce(F.sum("part_size").over(
            Window.partitionBy("source").orderBy("part")
            .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    inner = Window.partitionBy("source", "part").orderBy("key", "id").rowsBetween(
        Window.unboundedPreceding, -1)
    return dealt.withColumn("inner", F.coalesce(F.sum("size").over(inner), F.lit(0))).join(
        sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))
    ).withColumn("offset", F.col("base") + F.col("inner")).drop("s", "p", "part", "inner", "base")


def slots(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(source, shard, block, pass)``: every slot of the mix and the block that it takes."""
    counted = targets.where("source_size > 0").withColumn(
        "blocks", F.ceil(F.col("source_size") / block_words)).withColumn(
        "slots", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long")
    ).withColumn("shards", F.ceil(F.sum("target").over(Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)) / SHARD_WORDS)).where("slots > 0")
    # Long runs of slots are dealt out before they are written out one by one.
    # With a stated number of partitions they stay apart, though the runs themselves are tiny.
    chunk = 10_000
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = counted.withColumn("run", F.explode(F.expr(f"sequence(0L, (slots - 1) div {chunk})"))
                              ).repartition(tasks, "source", "run")
    each = runs.withColumn("slot", F.explode(F.expr(
        f"sequence(run * {chunk}, least(slots, (run + 1) * {chunk}) - 1)")))
    wide = "decimal(20, 0)"
    shift = F.pmod(F.xxhash64("source"), F.col("blocks"))
    number = (F.col("slot") % F.col("blocks")).cast(wide) * F.pmod(
        F.lit(STRIDE), F.col("blocks")).cast(wide) + shift.cast(wide)
    return each.select(
        "source", F.pmod(F.xxhash64("source", "slot"), F.col("shards")).alias("shard"),
        (number % F.col("blocks").cast(wide)).cast("long").alias("block"),
        F.expr("cast(slot div blocks as int)").alias("pass"))


def mix(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", share: float = 1.5, cap: float = 2.0,
        weights: Sequence[float] = (5.0, 2.0, 1.0),
        block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and the pieces of them that the mix takes.

    The first result has ``(row, key, id, source, size, source_size, target)`` per row of
    ``df``: its words, those of its source and the source's target.  The second has ``(row,
    key, source, shard, pass, first, last)``: words ``first`` to ``last`` (exclusive) of a row are
    taken by one slot.  Reruns agree.

    Null and blank texts have no words and are never taken; rows with a null source form a
    source of their own.  Repeated rows are separate documents with equal pieces of their
    own.  An empty table gives empty results.
    """
    rows = cut(df.select(
        F.monotonically_increasing_id().alias("row"), row_key(id_col, text_col).alias("key"),
        F.col(id_col).cast("long").alias("id"),
        F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long").alias("size")))
    targets = cut(source_targets(rows, share, cap, weights))
    named = targets.withColumnRenamed("source", "s")
    sizes = rows.join(named, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    pieces = _streams(rows).where("size > 0").withColumn("block", F.explode(F.expr(
        f"sequence(offset div {block_words}, (offset + size - 1) div {block_words})"))).select(
        "row", "key", "source", "block",
        F.greatest(F.lit(0), F.col("block") * block_words - F.col("offset")).alias("first"),
        F.least("size", (F.col("block") + 1) * block_words - F.col("offset")).alias("last"))
    # The planner sees the few sources that slots come from, not the slots' number: without the
    # hint it would broadcast them.
    chosen = slots(targets, block_words).select(
        F.col("source").alias("s"), F.col("block").alias("b"), "shard", "pass").hint("merge")
    taken = pieces.join(chosen, F.col("source").eqNullSafe(F.col("s"))
                        & (F.col("block") == F.col("b"))).drop("s", "b", "block")
    return sizes, taken


def mixed_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", **settings) -> DataFrame:
    """The mix as rows with the columns of ``df``: one per document and pass that takes any
    of it, with the words that the pass takes, their white space kept.

    A document that is taken whole keeps its text.  Keywords are those of ``mix``.
    """
    sizes, taken = mix(df, id_col, text_col, source_col, **settings)
    per_pass = taken.groupBy("row", "pass").agg(
        F.array_sort(F.collect_set(F.struct("first", "last"))).alias("pieces"))
    word = F.regexp_extract_all(F.col("text"), F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"),
                                F.lit(0))
    whole = F.aggregate("pieces", F.lit(0).cast("long"),
                        lambda n, p: n + p["last"] - p["first"])
    carried = df.select(F.struct("*").alias(ROW), row_key(id_col, text_col).alias("key"),
                        F.col(text_col).alias("text"))
    # Rows that are equal in id and text share their key; all take the pieces of the first.
    known = sizes.groupBy("key", "size").agg(F.min("row").alias("row")).join(per_pass, "row")
    joined = carried.join(known, "key").withColumn("part", F.when(
            whole == F.col("size"), F.col("text")).otherwise(F.concat_ws("", F.flatten(
                F.transform("pieces", lambda p: F.slice(
                    word, (p["first"] + 1).cast("int"), (p["last"] - p["first"]).cast("int")))))))
    return with_text(joined, F.col("part"), df, text_col)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes."""
    sizes, taken = mix(documents(spark, folder))
    words = taken.groupBy("row").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    return sizes.join(words, "row", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).alias("taken"))
