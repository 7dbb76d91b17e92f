"""Repeated bars are found without sorting or writing out all bars."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barflow.operators import quality
from barflow.tables import price_bars


@pytest.mark.parametrize("check", [quality.bar_quality_by_date, quality.duplicate_bars])
def test_bars_stream_past_the_repeated_hashes(spark, small, check):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As with so many repeated bars that Spark can't broadcast their hashes.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = check(price_bars(spark, small))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "ShuffledHashJoin" in plan
    assert not any("SortMergeJoin" in line and "_hash" in line for line in plan.splitlines())


def test_bars_without_a_copy_stay_where_they_are_read(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") < 3, 0).otherwise(F.col("id")).alias("v"),
                                      F.lit("k").alias("source_key"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = quality.duplicate_bars(rows)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert [tuple(r) for r in found.collect()] == [(0, 3, ["k"])]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan
