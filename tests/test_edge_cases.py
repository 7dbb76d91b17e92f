"""Edge cases of listing, extraction and runs, on small inputs built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from barflow.config import JobConfig
from barflow.operators import objects
from barflow.plans.job import run_incremental
from barflow.plans.ledger import Ledger
from barflow.sources.store import FileBarSource, TableBarSource
from tests.test_job_files import stage

BAR_COLS = ("ISIN string, Mnemonic string, Date string, Time string, StartPrice double, "
            "EndPrice double, MinPrice double, MaxPrice double, TradedVolume bigint, source_key string")


def test_prefix_listing_matches_at_any_depth_and_may_match_nothing(spark):
    listing = spark.createDataFrame(
        [("prefix/test1.csv", 10), ("prefix/deeper/test2.csv", 20), ("other/test3.csv", 30)],
        "object_key string, size_bytes bigint")
    got = sorted(r[0] for r in objects.list_files_by_prefix(listing, "prefix/").collect())
    assert got == ["prefix/deeper/test2.csv", "prefix/test1.csv"]
    assert objects.list_files_by_prefix(listing, "no-prefix/").count() == 0


def test_five_planned_days_one_without_files(spark, scratch):
    stage(scratch)
    days = ["2021-04-16", "2021-04-17", "2021-04-18", "2021-04-19", "2021-04-20"]
    assert FileBarSource(spark, scratch).extract(days).count() == 8


def _landed(spark, rows):
    bars = spark.createDataFrame(rows, BAR_COLS)
    listing = bars.select(F.col("source_key").alias("object_key")).distinct().withColumn(
        "last_modified", F.lit(dt.datetime(2024, 1, 1)))
    return TableBarSource(bars, listing)


def test_all_incomplete_bars_write_no_report_but_record_the_days(spark, scratch):
    rows = [("A", None, "2024-03-04", "09:00", 1.0, 1.0, 1.0, 1.0, 1, "2024-03-04/a.csv"),
            ("B", "b", "2024-03-05", "09:00", 1.0, None, 1.0, 1.0, 1, "2024-03-05/a.csv")]
    config = JobConfig(first_extract_date="2024-03-04")
    result = run_incremental(spark, _landed(spark, rows), scratch, config, "2024-03-05",
                             dt.datetime(2024, 3, 6, 6))
    assert result.report.count() == 0 and result.report_path is None
    assert not os.path.exists(os.path.join(scratch, "report1"))
    recorded = sorted(r[0] for r in Ledger(spark, os.path.join(scratch, "meta_file.csv")).read().collect())
    assert recorded == ["2024-03-04", "2024-03-05"]


def test_a_bar_delivered_in_two_objects_counts_twice(spark, scratch):
    bar = ("A", "a", "2024-03-04", "09:00", 1.0, 1.0, 1.0, 1.0, 5)
    rows = [bar + ("2024-03-04/x.csv",), bar + ("2024-03-04/x_r1.csv",)]
    config = JobConfig(first_extract_date="2024-03-04")
    result = run_incremental(spark, _landed(spark, rows), scratch, config, "2024-03-04",
                             dt.datetime(2024, 3, 5, 6))
    (row,) = result.report.collect()
    assert row["daily_traded_volume"] == 10


def test_a_ledger_without_source_data_fails_the_run_before_writing(spark, scratch):
    import pytest

    from barflow.plans.ledger import WrongLedger

    path = os.path.join(scratch, "meta_file.csv")
    spark.createDataFrame([("x", "y")], "bad_column_name string, datetime_of_processing string") \
        .write.option("header", True).csv(path)
    rows = [("A", "a", "2024-03-04", "09:00", 1.0, 1.0, 1.0, 1.0, 5, "2024-03-04/x.csv")]
    with pytest.raises(WrongLedger):
        run_incremental(spark, _landed(spark, rows), scratch, JobConfig(first_extract_date="2024-03-04"),
                        "2024-03-04", dt.datetime(2024, 3, 5, 6))
    assert not os.path.exists(os.path.join(scratch, "report1"))


def test_broadcast_only_within_the_row_bound(spark):
    import contextlib
    import io

    from barflow.session import broadcast_if_small

    df = spark.range(3)

    def extended(d):
        buffer = io.StringIO()
        with contextlib.redirect_stdout(buffer):
            d.explain(extended=True)
        return buffer.getvalue()

    assert "broadcast" in extended(broadcast_if_small(df, 3, limit=10))
    assert "broadcast" not in extended(broadcast_if_small(df, 3, limit=2))


def test_file_store_sees_only_objects_landed_by_the_run_start(spark, scratch):
    stage(scratch)
    landed = dt.datetime(2021, 4, 20, 12, tzinfo=dt.timezone.utc).timestamp()
    late = dt.datetime(2021, 4, 25, 12, tzinfo=dt.timezone.utc).timestamp()
    for day in ("2021-04-18", "2021-04-19"):
        for name in os.listdir(os.path.join(scratch, day)):
            stamp = late if day == "2021-04-19" else landed
            os.utime(os.path.join(scratch, day, name), (stamp, stamp))
    source = FileBarSource(spark, scratch)
    seen = source.extract(["2021-04-18", "2021-04-19"], visible_at=dt.datetime(2021, 4, 21))
    assert sorted({r["Date"] for r in seen.collect()}) == ["2021-04-18"]
