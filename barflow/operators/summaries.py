"""One small summary per day, from which any span of days is answered without its bars.

A summary holds the number of complete bars, a sketch of the instruments that traded and one of
the volumes.  Sketches of several days merge into those of the span, so an instrument counts once
however often it trades, and a quantile is that of all bars, not a mean of the days'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2 ** 14 registers estimate a distinct count within about 0.8% (standard error).
INSTRUMENT_BITS = 14
# Ranks of quantiles are off by about 0.25% of all bars at this size.
VOLUME_SIZE = 2000


def day_summaries(complete: DataFrame) -> DataFrame:
    """``(Date, bars, instruments, volumes)`` per day of complete bars, repeats counted."""
    return complete.groupBy("Date").agg(
        F.count("*").alias("bars"),
        F.hll_sketch_agg("ISIN", INSTRUMENT_BITS).alias("instruments"),
        F.kll_sketch_agg_bigint("TradedVolume", VOLUME_SIZE).alias("volumes"))


def month_spans(days: DataFrame) -> DataFrame:
    """Per pair of months present, from the first to the last: number of bars, instruments, and
    the median and 99th percentile of the volume.

    ``days`` are summaries of :func:`day_summaries`.  They merge into months before these merge
    into spans.  Volumes reported are volumes that occur.
    """
    def merged(rows: DataFrame, *keys) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.sum("bars").alias("bars"), F.hll_union_agg("instruments").alias("instruments"),
            F.kll_merge_agg_bigint("volumes").alias("volumes"))

    months = merged(days, F.left("Date", F.lit(7)).alias("month"))
    present = F.array(*[F.lit(r["month"]) for r in days.select(
        F.left("Date", F.lit(7)).alias("month")).distinct().collect()]).cast("array<string>")
    firsts = F.filter(present, lambda m: m <= F.col("month"))
    lasts = F.filter(present, lambda m: m >= F.col("month"))
    spans = merged(months.withColumn("first_month", F.explode(firsts)).withColumn(
        "last_month", F.explode(lasts)), "first_month", "last_month")
    return spans.select(
        "first_month", "last_month", "bars",
        F.hll_sketch_estimate("instruments").alias("instruments"),
        F.kll_sketch_get_quantile_bigint("volumes", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_bigint("volumes", F.lit(0.99)).alias("p99"))
