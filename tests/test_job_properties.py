"""Properties of repeated runs over a landed bar table built here.

Bars and object keys below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from barflow.config import JobConfig
from barflow.plans.job import run_incremental
from barflow.sources.store import TableBarSource

COLS = ("ISIN string, Mnemonic string, Date string, Time string, StartPrice double, "
        "EndPrice double, MinPrice double, MaxPrice double, TradedVolume bigint, source_key string")


def landed_bars(spark, days, isins=("A", "B", "C"), seed=7):
    rnd = random.Random(seed)
    rows = []
    for day in days:
        for isin in isins:
            if rnd.random() < 0.2:
                continue  # this instrument does not trade that day
            for minute in range(rnd.randint(1, 4)):
                price = round(rnd.uniform(1, 100), 2)
                rows.append((isin, isin.lower(), day, f"09:{minute:02d}", price, price, price, price,
                             rnd.randint(1, 500), f"{day}/{day}_BINS_XMKT09_000.csv"))
    bars = spark.createDataFrame(rows, COLS)
    listing = bars.select(F.col("source_key").alias("object_key")).distinct().withColumn(
        "last_modified", F.lit(dt.datetime(2024, 1, 1)))
    return TableBarSource(bars, listing)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_resumed_runs_equal_a_backfill(spark, scratch):
    days = [(dt.date(2024, 3, 4) + dt.timedelta(days=i)).isoformat() for i in range(8)]
    source = landed_bars(spark, days)
    backfill = run_incremental(spark, source, f"{scratch}/backfill",
                               JobConfig(first_extract_date=days[0]), days[-1],
                               dt.datetime(2024, 3, 20, 6))
    # A look-back as long as the span covers every gap in any instrument's trading.
    resumed = JobConfig(first_extract_date=days[0], cutoff="resume", lookback_days=len(days))
    parts = []
    for i, day in enumerate(days):
        run = run_incremental(spark, source, f"{scratch}/daily", resumed, day,
                              dt.datetime(2024, 3, 20, 6, i))
        parts.extend(_rows(run.report))
    assert sorted(parts) == _rows(backfill.report)


def test_a_short_lookback_loses_changes_after_a_gap(spark, scratch):
    rows = [("A", "a", d, "09:00", p, p, p, p, 1, f"{d}/{d}_BINS_XMKT09_000.csv")
            for d, p in (("2024-03-01", 10.0), ("2024-03-04", 11.0))]
    bars = spark.createDataFrame(rows, COLS)
    listing = bars.select(F.col("source_key").alias("object_key")).withColumn(
        "last_modified", F.lit(dt.datetime(2024, 1, 1)))
    source = TableBarSource(bars, listing)
    config = JobConfig(first_extract_date="2024-03-01", cutoff="resume")
    # Daily runs: Friday, then the weekend days without trading, then Monday.
    for day in ("2024-03-01", "2024-03-02", "2024-03-03"):
        run_incremental(spark, source, scratch, config, day, dt.datetime.fromisoformat(day + " 18:00"))
    monday = run_incremental(spark, source, scratch, config, "2024-03-04", dt.datetime(2024, 3, 4, 18))
    (row,) = monday.report.collect()
    assert row["Date"] == "2024-03-04" and row["change_prev_closing_%"] is None


def test_a_rerun_writes_nothing_and_reports_nothing(spark, scratch):
    days = ["2024-03-04", "2024-03-05"]
    source = landed_bars(spark, days)
    config = JobConfig(first_extract_date=days[0])
    run_incremental(spark, source, scratch, config, days[-1], dt.datetime(2024, 3, 6, 6))
    again = run_incremental(spark, source, scratch, config, days[-1], dt.datetime(2024, 3, 6, 7))
    assert again.report_path is None and again.recorded == [] and again.report.count() == 0
