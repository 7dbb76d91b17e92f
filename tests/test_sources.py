"""CSV and Parquet sinks, guarded writes, publishing, object listing and CSV objects.

Rows below are made up for the tests and include awkward text.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.sources import sinks
from barflow.sources.store import TableBarSource

ODD_TEXT = ["  leading", "trailing  ", "comma, inside", 'quote " inside', "Ärger ÇELIK", "NA", "", None]


def odd_table(spark):
    rows = [(i, t, float(i) / 3, None if i % 3 == 0 else float("nan")) for i, t in enumerate(ODD_TEXT)]
    return spark.createDataFrame(rows, "id bigint, text string, price double, other double")


def test_csv_round_trip_keeps_text_and_reads_nan_as_null(spark, scratch):
    df = odd_table(spark)
    sinks.write_table(df, f"{scratch}/t.csv", "csv")
    back = sinks.read_table(spark, f"{scratch}/t.csv", "csv", schema=df.schema)
    got = {r["id"]: r for r in back.collect()}
    for i, text in enumerate(ODD_TEXT):
        assert got[i]["text"] == text
        assert got[i]["price"] == pytest.approx(i / 3, rel=0, abs=0)
        assert got[i]["other"] is None


def test_parquet_round_trip_keeps_nan(spark, scratch):
    df = odd_table(spark)
    sinks.write_table(df, f"{scratch}/t.parquet", "parquet")
    back = sinks.read_table(spark, f"{scratch}/t.parquet", "parquet")
    assert sum(1 for r in back.collect() if r["other"] is not None and math.isnan(r["other"])) == 5


def test_writes_replace_the_target_only_when_asked(spark, scratch):
    sinks.write_table(odd_table(spark), f"{scratch}/t", "parquet")
    with pytest.raises(Exception, match="already exists"):
        sinks.write_table(odd_table(spark).limit(2), f"{scratch}/t", "parquet")
    sinks.write_table(odd_table(spark).limit(2), f"{scratch}/t", "parquet", mode="overwrite")
    assert spark.read.parquet(f"{scratch}/t").count() == 2


def test_guarded_write_skips_empty_and_rejects_unknown_formats(spark, scratch):
    target = f"{scratch}/g"
    df = odd_table(spark)
    assert sinks.write_guarded(df, target, "parquet")
    assert not sinks.write_guarded(df.where(F.lit(False)), target, "parquet", mode="overwrite")
    assert not sinks.write_guarded(df.where(F.lit(False)), target, "narcuet")
    with pytest.raises(sinks.WrongFormat):
        sinks.write_guarded(df.limit(1), target, "narcuet")
    with pytest.raises(sinks.WrongFormat):
        sinks.read_table(spark, target, "narcuet")
    assert spark.read.parquet(target).count() == len(ODD_TEXT)


def test_publish_keeps_earlier_reports_and_skips_empty_ones(spark, scratch):
    df = odd_table(spark)
    first = sinks.publish_report(df, scratch, "report1/r_", dt.datetime(2025, 1, 1, 6), "parquet")
    second = sinks.publish_report(df, scratch, "report1/r_", dt.datetime(2025, 1, 2, 6), "csv")
    none = sinks.publish_report(df.where(F.lit(False)), scratch, "report1/r_",
                                dt.datetime(2025, 1, 3, 6), "parquet")
    assert first.endswith("report1/r_20250101_060000.parquet")
    assert second.endswith("report1/r_20250102_060000.csv")
    assert none is None and not os.path.exists(f"{scratch}/report1/r_20250103_060000.parquet")
    assert spark.read.parquet(first).count() == len(ODD_TEXT)


def _bar_line(isin, date, time, price, volume="10", trades="1"):
    return f"{isin},SYM,Desc,Common stock,EUR,7,{date},{time},{price},{price},{price},{price},{volume},{trades}"


def test_table_source_respects_the_listing_and_landing_time(spark):
    bars = spark.createDataFrame(
        [("A", "2024-01-02", "2024-01-02/a.csv"), ("A", "2024-01-02", "2024-01-02/b.csv"),
         ("A", "2024-01-01", "2024-01-02/c.csv"), ("A", "2024-01-03", "2024-01-03/a.csv")],
        "ISIN string, Date string, source_key string")
    listing = spark.createDataFrame(
        [("2024-01-02/a.csv", dt.datetime(2024, 1, 2, 9)), ("2024-01-02/c.csv", dt.datetime(2024, 1, 9)),
         ("2024-01-03/a.csv", dt.datetime(2024, 1, 3, 9))],
        "object_key string, last_modified timestamp")
    source = TableBarSource(bars, listing)
    assert sorted(r["source_key"] for r in source.extract(["2024-01-02"]).collect()) == [
        "2024-01-02/a.csv", "2024-01-02/c.csv"]
    seen = source.extract(["2024-01-02"], visible_at=dt.datetime(2024, 1, 5))
    assert [r["source_key"] for r in seen.collect()] == ["2024-01-02/a.csv"]
    assert source.extract([]).count() == 0


def test_line_breaks_inside_text_need_multi_line_reading(spark, scratch):
    df = spark.createDataFrame([(1, "two\nlines"), (2, "one line")], "id bigint, text string")
    sinks.write_table(df, f"{scratch}/t.csv", "csv")
    back = sinks.read_table(spark, f"{scratch}/t.csv", "csv", schema=df.schema, multi_line=True)
    assert sorted(tuple(r) for r in back.collect()) == [(1, "two\nlines"), (2, "one line")]
