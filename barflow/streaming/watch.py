"""Watching live bars and the live listing: trading pauses, and when a day's data was there.

Each stream keeps counts or sets that don't depend on the order of arrival, and writes what
changed to an :class:`UpsertSink`; what is asked for is read from the current rows.  A restart
with the same folders neither loses nor repeats anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators.report import completeness, drop_incomplete_rows
from barflow.streaming.daily import DAY_KEYS, run_to_completion
from barflow.streaming.sink import UpsertSink

OBJECT_KEYS = (*DAY_KEYS, "source_key")


def maintain_trading_minutes(bars_stream: DataFrame, path: str) -> UpsertSink:
    """Consume the available bars into the minutes with trades of every instrument-day.

    An instrument-day keeps at most one entry per minute, however many bars it has.
    """
    minutes = drop_incomplete_rows(bars_stream).groupBy(*DAY_KEYS).agg(
        F.collect_set("Time").alias("times"))
    sink = UpsertSink(f"{path}/minutes", DAY_KEYS)
    run_to_completion(minutes, sink, f"{path}/minutes-progress")
    return sink


def trading_pauses(spark: SparkSession, sink: UpsertSink, over_minutes: int = 60) -> DataFrame:
    """Every time between two successive minutes with trades of an instrument-day that is longer
    than ``over_minutes``: ``silent_from``, ``resumed_at`` and ``minutes``."""
    def minute(time):
        return (F.substring(time, 1, 2).cast("int") * 60 + F.substring(time, 4, 2).cast("int"))

    ordered = sink.table(spark).withColumn("times", F.array_sort("times"))
    pairs = F.zip_with(F.slice("times", F.lit(1), F.size("times") - 1),
                       F.slice("times", F.lit(2), F.size("times")), lambda a, b: F.struct(
        a.alias("silent_from"), b.alias("resumed_at"), (minute(b) - minute(a)).alias("minutes")))
    return ordered.select(*DAY_KEYS, F.inline(pairs)).where(F.col("minutes") > over_minutes)


def maintain_availability(bars_stream: DataFrame, listing_stream: DataFrame,
                          path: str) -> tuple[UpsertSink, UpsertSink]:
    """Consume the available bars, counted per instrument-day and object, and listed objects.

    Either may come first; they meet when they are read.
    """
    counted = bars_stream.groupBy(*OBJECT_KEYS).agg(
        F.count_if(completeness(bars_stream)).alias("complete"))
    bars, listed = UpsertSink(f"{path}/bars", OBJECT_KEYS), UpsertSink(f"{path}/listed",
                                                                       ("source_key",))
    run_to_completion(counted, bars, f"{path}/bars-progress")
    run_to_completion(listing_stream.groupBy(F.col("object_key").alias("source_key")).agg(
        F.max("last_modified").alias("landed")), listed, f"{path}/listed-progress")
    return bars, listed


def availability(spark: SparkSession, bars: UpsertSink, listed: UpsertSink) -> DataFrame:
    """Per instrument-day with a complete bar: its objects, when the first and the last of them
    landed, and its complete bars from objects that aren't listed."""
    found = bars.table(spark).where("complete > 0").join(listed.table(spark), "source_key", "left")
    return found.groupBy(*DAY_KEYS).agg(
        F.count("landed").alias("objects"), F.min("landed").alias("first_landed"),
        F.max("landed").alias("complete_at"),
        F.sum(F.when(F.col("landed").isNull(), F.col("complete")).otherwise(0)).alias(
            "unlisted_bars"))


def silent_objects(spark: SparkSession, bars: UpsertSink, listed: UpsertSink) -> DataFrame:
    """Listed objects that brought no bars, each once."""
    return listed.table(spark).join(bars.table(spark).select("source_key").distinct(),
                                    "source_key", "left_anti")
