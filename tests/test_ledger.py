"""Ledger reading and appending, the date spine and run plans, on small ledgers built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barflow.config import JobConfig
from barflow.plans import calendar, ledger, planner
from barflow.plans.job import plan_run

STAMP = "2022-04-02 12:33:23"


def ledger_df(spark, days):
    return spark.createDataFrame([(d, STAMP) for d in days], "source_data string, datetime_of_processing string")


def plan(spark, days, first="2022-04-12", as_of="2022-04-16", cutoff="configured"):
    led = None if days is None else ledger_df(spark, days)
    return plan_run(spark, led, JobConfig(first_extract_date=first, cutoff=cutoff), as_of)


def span(a, b):
    d0, d1 = dt.date.fromisoformat(a), dt.date.fromisoformat(b)
    return [(d0 + dt.timedelta(days=i)).isoformat() for i in range((d1 - d0).days + 1)]


def test_no_ledger_scans_the_whole_spine(spark):
    scanned, recorded, cutoff = plan(spark, None)
    assert scanned == span("2022-04-11", "2022-04-16")
    assert recorded == span("2022-04-12", "2022-04-16") and cutoff == "2022-04-12"


def test_partial_ledger_resumes_before_the_first_gap(spark):
    scanned, recorded, cutoff = plan(spark, ["2022-04-12", "2022-04-11", "2022-04-13", "2022-04-03"])
    assert scanned == span("2022-04-13", "2022-04-16")
    assert recorded == span("2022-04-13", "2022-04-16") and cutoff == "2022-04-12"


def test_gap_at_the_first_day_after_the_start(spark):
    scanned, recorded, _ = plan(spark, ["2022-04-12", "2022-04-14", "2022-04-15", "2022-04-16"])
    assert scanned == span("2022-04-12", "2022-04-16") and recorded == scanned


def test_complete_ledger_plans_nothing(spark):
    assert plan(spark, span("2022-04-12", "2022-04-16")) == ([], [], None)


def test_resume_cutoff_does_not_record_the_lookback_day(spark):
    scanned, recorded, cutoff = plan(spark, ["2022-04-12", "2022-04-13"], cutoff="resume")
    assert scanned == span("2022-04-13", "2022-04-16")
    assert recorded == span("2022-04-14", "2022-04-16") and cutoff == "2022-04-14"


def test_leading_zeros_are_optional_and_repeats_are_ignored(spark):
    done = ledger.processed_dates(ledger_df(spark, ["2022-4-3", "2022-04-03", "2022-04-03"]))
    assert [r[0] for r in done.collect()] == [dt.date(2022, 4, 3)]


def test_wrong_header_fails_the_read(spark):
    bad = spark.createDataFrame([("2022-04-12", STAMP)], "bad_column_name string, datetime_of_processing string")
    with pytest.raises(ledger.WrongLedger):
        ledger.ledger_read(bad)


def test_ledger_file_round_trip_and_append(spark, scratch):
    store = ledger.Ledger(spark, f"{scratch}/meta_file.csv")
    assert store.read() is None
    store.import_rows(ledger_df(spark, ["2022-04-12", "2022-04-11", "2022-04-13", "2022-04-03"]))
    days = spark.createDataFrame([("2022-02-12",), ("2022-02-13",)], "d string").select(
        F.to_date("d").alias("record_date"))
    store.append_days(days, dt.datetime(2022, 4, 20, 8, 5, 9))
    rows = sorted(tuple(r) for r in store.read().collect())
    assert len(rows) == 6
    assert ("2022-02-12", "2022-04-20 080509") in rows and ("2022-04-03", STAMP) in rows


def test_append_to_a_ledger_with_a_wrong_header_writes_nothing(spark, scratch):
    path = f"{scratch}/meta_file.csv"
    spark.createDataFrame([("x", "y")], "bad string, datetime_of_processing string").write.option(
        "header", True).csv(path)
    store = ledger.Ledger(spark, path)
    with pytest.raises(ledger.WrongLedger):
        store.append_days(spark.range(1).select(F.current_date().alias("record_date")),
                          dt.datetime(2022, 1, 1))
    assert spark.read.option("header", True).csv(path).count() == 1


def test_spine_of_equal_first_and_run_date_has_two_days(spark):
    runs = spark.createDataFrame([(1, "2022-04-12", "2022-04-12")],
                                 "run_id bigint, first_extract_date string, as_of string")
    assert calendar.date_spine(runs).count() == 2


def test_first_date_after_run_date_fails(spark):
    runs = spark.createDataFrame([(1, "3000-12-30", "2022-04-12")],
                                 "run_id bigint, first_extract_date string, as_of string")
    with pytest.raises(Exception, match="bad date range"):
        calendar.date_spine(runs).collect()


def test_invalid_date_text_fails(spark):
    runs = spark.createDataFrame([(1, "2022-13-45", "2022-04-12")],
                                 "run_id bigint, first_extract_date string, as_of string")
    with pytest.raises(Exception, match="not a valid date"):
        calendar.date_spine(runs).collect()


def test_gap_ranges(spark):
    missing = spark.createDataFrame([(dt.date(2022, 1, d),) for d in (3, 4, 5, 9, 11, 12)],
                                    "missing_date date")
    got = sorted(tuple(r) for r in planner.gap_ranges(missing).collect())
    assert [(a.day, b.day, n) for a, b, n in got] == [(3, 5, 3), (9, 9, 1), (11, 12, 2)]


def test_single_run_plan_agrees_with_the_dataframe_planner(spark, small):
    from barflow import tables
    from barflow.plans.job import plan_days

    runs = tables.job_runs(spark, small)
    stored = tables.ingest_ledger(spark, small)
    plan = planner.incremental_plan(runs, stored).collect()
    done = {r[0] for r in ledger.processed_dates(stored).collect()}
    for run in runs.collect():
        scanned, recorded, _ = plan_days(done, run["first_extract_date"], run["as_of"])
        mine = sorted(r["scan_date"].isoformat() for r in plan if r["run_id"] == run["run_id"])
        assert scanned == mine
        assert recorded == [d for d in mine if d >= run["first_extract_date"]]


def test_catchup_runs_split_gaps_by_the_longest_run(spark):
    gaps = spark.createDataFrame([(dt.date(2025, 2, 10), dt.date(2025, 2, 25)),
                                  (dt.date(2025, 6, 9), dt.date(2025, 6, 9))],
                                 "gap_start date, gap_end date")
    got = sorted((r["report_first"].isoformat(), r["run_as_of"].isoformat(), r["scan_first"].isoformat(),
                  r["days"]) for r in planner.catchup_runs(gaps, 7).collect())
    assert got == [
        ("2025-02-10", "2025-02-16", "2025-02-09", 7),
        ("2025-02-17", "2025-02-23", "2025-02-16", 7),
        ("2025-02-24", "2025-02-25", "2025-02-23", 2),
        ("2025-06-09", "2025-06-09", "2025-06-08", 1),
    ]


def test_compacted_ledger_keeps_every_row_in_one_file(spark, scratch):
    import os

    store = ledger.Ledger(spark, f"{scratch}/meta_file.csv")
    for day in ("2022-04-11", "2022-04-12", "2022-04-12"):
        store.import_rows(ledger_df(spark, [day]))
    compacted = store.compact_to(f"{scratch}/meta_compacted.csv")
    parts = [n for n in os.listdir(f"{scratch}/meta_compacted.csv") if n.endswith(".csv")]
    assert len(parts) == 1
    assert sorted(map(tuple, compacted.read().collect())) == sorted(map(tuple, store.read().collect()))
    with pytest.raises(Exception, match="already exists"):
        store.compact_to(f"{scratch}/meta_compacted.csv")
