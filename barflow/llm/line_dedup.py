"""Deletion of runs of lines that occur earlier in the corpus.

Every line has an id, and a document is a sequence of line ids.  Sums of characters over
1, 2, 4, ... lines from each line on are made by prefix doubling.  From them follows, for
each line, the shortest run that starts there and the shortest that ends there and holds
enough characters.  Runs are named by their lines; those with equal names share that prefix
of their suffixes.  The first in document order is the original, the others are deleted.

These runs cover every repeated run that holds enough, whatever its number of lines: from
its start the shortest run lies inside it, and any line beyond that one ends a shortest run
that lies inside it too.  What lies inside a repeated run is repeated, so maximal runs go
entirely, and nothing else goes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.common import ROW, cut, documents, row_key, with_text

MIN_CHARS = 40


def line_runs(df: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """``(name, key, id, line, lines)``: for each line the shortest runs that start and that end
    with it and hold ``min_chars`` characters (a line end counts as one), each run once."""
    levels = math.ceil(math.log2(min_chars)) if min_chars > 1 else 0
    rows = df.select(
        row_key(id_col, text_col).alias("key"), F.col(id_col).cast("long").alias("id"),
        F.split(F.col(text_col), "\n", -1).alias("text_lines")).where(
        F.col("text_lines").isNotNull()).select(
        "key", "id",
        F.transform("text_lines", lambda x: F.xxhash64(x)).alias("n0"),
        F.transform("text_lines", lambda x: F.length(x) + 1).alias("c0"))
    for level in range(1, levels):
        half = (1 << level) >> 1
        for kind, both in (("n", f"xxhash64({level}, x, n{level - 1}[i + {half}])"),
                           ("c", f"x + c{level - 1}[i + {half}]")):
            last = f"{kind}{level - 1}"
            rows = rows.withColumn(f"{kind}{level}", F.expr(
                f"transform(slice({last}, 1, greatest(size({last}) - {half}, 0)), "
                f"(x, i) -> {both})"))
    # The most lines that don't hold enough yet, longest widths first: ``at`` is the next line
    # in reading order or against it, ``chars`` and ``name`` stand for the lines passed.
    rows = rows.withColumn("ahead", F.expr(
        "transform(n0, (x, i) -> struct(i as at, 0 as chars, 0L as name))")).withColumn(
        "back", F.col("ahead"))
    for level in reversed(range(levels)):
        width = 1 << level
        for side, first, then in (("ahead", "s.at", f"s.at + {width}"),
                                  ("back", f"s.at - {width - 1}", f"s.at - {width}")):
            rows = rows.withColumn(side, F.expr(
                f"transform({side}, s -> if(s.chars + get(c{level}, {first}) < {min_chars}, "
                f"struct({then} as at, s.chars + get(c{level}, {first}) as chars, "
                f"xxhash64(s.name, get(n{level}, {first})) as name), s))"))
    name = "xxhash64({}, s.name, get(n0, s.at)) as name"
    ahead = (f"transform(ahead, (s, i) -> if(s.at < size(n0), struct({name.format(0)}, "
             "i as line, s.at - i + 1 as lines), null))")
    # A run that is the shortest from its start too is listed there.
    back = (f"transform(back, (s, i) -> if(s.at >= 0 and s.chars + get(c0, s.at) - c0[i] >= "
            f"{min_chars}, struct({name.format(1)}, s.at as line, i - s.at + 1 as lines), null))")
    return rows.select("key", "id", F.inline(F.expr(
        f"filter(concat({ahead}, {back}), x -> x is not null)")))


def repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_chars: int = MIN_CHARS) -> DataFrame:
    """``(key, dropped)``: the positions of the lines of each row that repeat an earlier run."""
    runs = cut(line_runs(df, id_col, text_col, min_chars))
    place = F.struct("id", "key", "line")
    originals = runs.groupBy("name").agg(F.min(place).alias("original"),
                                         F.max(place).alias("last")).where(
        "original < last").select("name", "original")
    copies = runs.join(originals, "name").where(place > F.col("original"))
    return copies.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_set(
        F.expr("sequence(line, line + lines - 1)")))).alias("dropped"))


def drop_repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_chars: int = MIN_CHARS) -> DataFrame:
    """``df`` with texts that have lost the lines of runs that occur earlier.

    A run is any number of lines in a row that hold ``min_chars`` characters together.
    Earlier means a smaller id, rows without id first, or an earlier line of the same
    text.  All rows stay; a text that only repeats others becomes empty.  Null texts stay
    null.  Rows repeated exactly count as one document given twice and keep equal texts.
    An empty table gives an empty result.
    """
    return with_text(_kept(df, id_col, text_col, min_chars), F.col("kept"), df, text_col)


def _kept(df: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    dropped = repeated_lines(df, id_col, text_col, min_chars)
    carried = df.select(F.struct("*").alias(ROW), row_key(id_col, text_col).alias("key"),
                        F.col(text_col).alias("text"))
    lines = F.split("text", "\n", -1)
    left = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped"),
                       lambda i: F.get(F.col("text_lines"), i))
    return carried.join(dropped, "key", "left").withColumn(
        "text_lines", F.when(F.col("dropped").isNotNull(), lines)).withColumn(
        "kept", F.when(F.col("dropped").isNull(), F.col("text"))
        .otherwise(F.concat_ws("\n", left)))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated lines, with the number of lines removed."""
    kept = _kept(documents(spark, folder), "doc_id", "text", MIN_CHARS)
    return kept.select(
        F.col(f"{ROW}.doc_id").alias("doc_id"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_removed"),
        F.col("kept").alias("text"))
