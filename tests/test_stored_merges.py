"""Stored reports and ledgers merged, stopped and resumed.

Runs, rows and ledger entries below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barflow import session, tables
from barflow.config import JobConfig
from barflow.jobs import run_jobs
from barflow.operators.report import daily_report
from barflow.plans.job import run_incremental
from barflow.plans.ledger import Ledger, WrongLedger
from barflow.plans.replay import CumulativeReport, report_differences
from barflow.sources.store import TableBarSource

ROWS = "run_id long, started_at timestamp_ntz, ISIN string, Date string, change double"
RUN_TIME = dt.datetime(2025, 10, 31, 6)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_second_merge_replaces_values_even_by_null(spark, scratch):
    first, second = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    path = f"{scratch}/report"
    CumulativeReport(spark, path).merge(spark.createDataFrame(
        [(1, first, "A", "2025-01-01", 1.0), (1, first, "B", "2025-01-01", 2.0)], ROWS))
    later = spark.createDataFrame(
        [(2, second, "A", "2025-01-01", None), (2, second, "C", "2025-01-02", 3.0)], ROWS)
    want = [(1, "B", 2.0), (2, "A", None), (2, "C", 3.0)]
    for _ in range(2):
        merged = CumulativeReport(spark, path).merge(later)
        assert _rows(merged.select("run_id", "ISIN", "change")) == want


def test_a_single_ledger_file_is_taken_over(spark, small, scratch):
    source = TableBarSource(tables.price_bars(spark, small), tables.bar_objects(spark, small))
    config = JobConfig(first_extract_date="2025-09-01")
    old = [(f"2025-09-{d:02d}", "2025-09-25 06:00:00") for d in range(1, 26)]
    path = f"{scratch}/{config.ledger_path}"
    with open(path, "w", encoding="utf-8") as file:
        file.writelines(",".join(row) + "\n" for row in [("source_data", "datetime_of_processing"),
                                                         *old])
    first = run_incremental(spark, source, scratch, config, "2025-09-29", RUN_TIME)
    second = run_incremental(spark, source, scratch, config, "2025-09-30",
                             RUN_TIME + dt.timedelta(hours=1))
    assert first.recorded == [f"2025-09-{d}" for d in range(25, 30)]
    assert second.recorded == ["2025-09-29", "2025-09-30"]
    want = old + [(d, "2025-10-31 060000") for d in first.recorded] + [
        (d, "2025-10-31 070000") for d in second.recorded]
    assert _rows(Ledger(spark, path).read()) == sorted(want, key=repr)


def test_a_wrong_ledger_file_fails_before_a_report_is_written(spark, small, tmp_path):
    source = TableBarSource(tables.price_bars(spark, small), tables.bar_objects(spark, small))
    config = JobConfig(first_extract_date="2025-09-01")
    (tmp_path / config.ledger_path).write_text("day,stamp\n2025-09-01,x\n")
    with pytest.raises(WrongLedger):
        run_incremental(spark, source, str(tmp_path), config, "2025-09-30", RUN_TIME)
    assert [p.name for p in tmp_path.iterdir()] == [config.ledger_path]


def test_unpublished_days_are_shown(spark, small):
    report = daily_report(tables.price_bars(spark, small), cutoff="2025-06-02")
    names = report.columns[2:]
    left_out = F.col("Date") == "2025-06-10"
    found = report_differences(report.where(~left_out), report, names)
    assert found.count() == report.where(left_out).count() > 0
    assert found.where("is_published").count() == 0
    full = run_jobs.report_diff_against_backfill(spark, small)
    assert full.where("not is_published and size(changed_columns) < 6").count() == 0


def test_a_cluster_session_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_dir(Session())


def test_backfill_puts_the_cumulative_report_right(spark, small):
    stored = run_jobs._cumulative_report(spark, small)
    backfill = run_jobs.backfill_job(spark, small).cache()
    keys = [tuple(r) for r in stored.table.current().select("ISIN", "Date").collect()]
    first = run_jobs.merge_backfill(stored, backfill, run_jobs.RUN_TIME).collect()
    assert {r["merge_action"] for r in first} == {"added", "changed", "unchanged"}
    assert all((r["merge_action"] == "added") == ((r["ISIN"], r["Date"]) not in keys) for r in first)
    want = {tuple(r) for r in backfill.collect()}
    assert want <= {tuple(r)[:-1] for r in first}
    again = run_jobs.merge_backfill(stored, backfill, run_jobs.RERUN_TIME)
    assert {r[0] for r in again.select("merge_action").distinct().collect()} == {"unchanged"}
