"""Operators over the object listing of the source store.

The listing holds one row per stored object (``object_key``, ``size_bytes``,
``last_modified``, ``etag``); bars carry the key of the object they were read
from in ``source_key``.  The listing grows with the number of objects, not with
the bars inside them, so joins against it are left to adaptive execution, which
broadcasts it when it is measured to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "object_key"


def list_files_by_prefix(listing: DataFrame, prefix: str) -> DataFrame:
    """Objects whose key starts with ``prefix`` (exact, case-sensitive), at any depth."""
    return listing.where(F.col(KEY).startswith(prefix)).select(KEY, "size_bytes")


def key_date(col: str = KEY):
    """The date prefix of an object key (its first ten characters)."""
    return F.substring(F.col(col), 1, 10)


def key_hour(col: str = KEY):
    """The hour of an object key: the two digits after ``XMKT``."""
    return F.regexp_extract(F.col(col), r"XMKT([0-9]{2})", 1)


def expected_by(col: str = KEY):
    """When an object should have landed: its date at its hour, plus two hours."""
    hour = key_hour(col)
    base = F.to_timestamp_ntz(key_date(col), F.lit("yyyy-MM-dd"))
    return F.when(
        hour != "",
        base + F.make_dt_interval(F.lit(0), hour.cast("int") + 2),
    )


def minutes_between(start, end):
    """Whole minutes from ``start`` to ``end`` (rounded down for later ``end``).

    Both are zone-free timestamps, so no daylight-saving shift of the
    session's time zone enters the difference.
    """
    return F.timestamp_diff("MINUTE", start, end).cast("bigint")


def late_objects(listing: DataFrame) -> DataFrame:
    """Objects that landed more than an hour after their hour ended, with the delay."""
    timed = listing.select(
        KEY,
        expected_by().alias("expected_by"),
        F.col("last_modified").cast("timestamp_ntz").alias("last_modified"),
    )
    late = timed.where(F.col("last_modified") > F.col("expected_by"))
    return late.withColumn("delay_minutes",
                           minutes_between(F.col("expected_by"), F.col("last_modified")))


def _bar_keys(bars: DataFrame, key_col: str) -> DataFrame:
    return bars.select(F.col(key_col).alias(KEY)).where(F.col(KEY).isNotNull()).distinct()


def empty_objects(listing: DataFrame, bars: DataFrame, key_col: str = "source_key") -> DataFrame:
    """Listed objects that hold no bars (header-only files)."""
    return listing.join(_bar_keys(bars, key_col), KEY, "left_anti").select(KEY, "size_bytes")


def object_bar_counts(listing: DataFrame, bars: DataFrame, key_col: str = "source_key") -> DataFrame:
    """Per key that is listed or named by a bar: whether it is listed and how many bars it holds."""
    counts = bars.groupBy(F.col(key_col).alias(KEY)).agg(F.count(F.lit(1)).alias("bar_rows"))
    listed = listing.select(KEY, F.lit(True).alias("listed"))
    joined = listed.join(counts, KEY, "full_outer")
    return joined.select(
        KEY,
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        F.coalesce(F.col("bar_rows"), F.lit(0)).cast("bigint").alias("bar_rows"),
    )


def redelivered_objects(listing: DataFrame, bars: DataFrame, key_col: str = "source_key") -> DataFrame:
    """Etags shared by two or more objects that hold bars: the same content delivered again."""
    holding = listing.join(_bar_keys(bars, key_col), KEY, "left_semi")
    groups = holding.groupBy("etag").agg(
        F.array_sort(F.collect_list(KEY)).alias("object_keys"),
        F.min("last_modified").alias("first_landed"),
        F.max("last_modified").alias("last_landed"),
        F.count(F.lit(1)).alias("_n"),
    )
    return groups.where(F.col("_n") >= 2).drop("_n")


def redelivered_copies(listing: DataFrame, bars: DataFrame, key_col: str = "source_key") -> DataFrame:
    """Keys of objects that repeat the content of an earlier landed one (of equal ones, the least key's)."""
    holding = listing.join(_bar_keys(bars, key_col), KEY, "left_semi")
    first = holding.groupBy("etag").agg(F.min(F.struct("last_modified", KEY))[KEY].alias("_first"))
    return holding.join(first, "etag").where(F.col(KEY) != F.col("_first")).select(KEY)
