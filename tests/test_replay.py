"""Replaying the scheduled runs, checked against a plain step-by-step simulation.

The simulation keeps the ledger as a Python set, plans each run by hand and
computes each run's report with DuckDB over the bars visible to it.
"""

from __future__ import annotations

import datetime as dt

from barflow.jobs import run_jobs, sql
from tests.compare import duckdb_rows, normalise


def _simulate(folder):
    _, ledger_rows = duckdb_rows(folder, "SELECT source_data FROM ingest_ledger")
    done = {dt.date.fromisoformat(r[0].strip()) for r in ledger_rows}
    _, runs = duckdb_rows(folder, "SELECT run_id, started_at, as_of, first_extract_date, outcome "
                                  "FROM job_runs ORDER BY started_at, run_id")
    written = []
    for run_id, started, as_of, first, outcome in runs:
        if outcome == "failed_before_report":
            continue
        f, a = dt.date.fromisoformat(first), dt.date.fromisoformat(as_of)
        days = [f + dt.timedelta(days=i) for i in range((a - f).days + 1)]
        missing = [d for d in days if d not in done]
        if not missing:
            continue
        resume = min(missing)
        scan = [resume - dt.timedelta(days=1) + dt.timedelta(days=i)
                for i in range((a - resume).days + 2)]
        keys = ", ".join(f"'{d.isoformat()}'" for d in scan)
        source = (f"(SELECT * FROM price_bars WHERE substr(source_key, 1, 10) IN ({keys}) AND "
                  f"source_key IN (SELECT object_key FROM bar_objects WHERE last_modified <= "
                  f"TIMESTAMP '{started.isoformat(sep=' ')}'))")
        _, rows = duckdb_rows(folder, sql.daily_report(source, cutoff=first))
        written += [(run_id, started) + tuple(r) for r in rows]
        if outcome == "succeeded":
            done |= {d for d in scan if d >= f}
    return written


def test_replay_matches_a_step_by_step_simulation(spark, small):
    expected = _simulate(small)
    rows, _ = run_jobs.replay_runs(spark, small)
    got = [tuple(r) for r in rows.collect()]
    assert normalise([r[:1] + r[2:] for r in got]) == normalise([r[:1] + r[2:] for r in expected])

    latest = {}
    for r in expected:
        key = (r[2], r[3])
        if key not in latest or (r[1], r[0]) > (latest[key][1], latest[key][0]):
            latest[key] = r
    merged = run_jobs.merge_reports(rows).drop("started_at")
    assert normalise([tuple(r) for r in merged.collect()]) == normalise(
        [r[:1] + r[2:] for r in latest.values()])


def test_revisions_name_changed_columns_between_successive_runs(spark):
    from barflow.plans.replay import revisions

    t = dt.datetime
    rows = spark.createDataFrame([
        (1, t(2025, 9, 1), "A", "2025-08-29", 1.0, None),
        (2, t(2025, 9, 2), "A", "2025-08-29", 1.0, None),
        (3, t(2025, 9, 3), "A", "2025-08-29", 2.0, 5.0),
        (3, t(2025, 9, 3), "B", "2025-08-29", 7.0, 1.0),
    ], "run_id bigint, started_at timestamp, ISIN string, Date string, open double, change double")
    got = [tuple(r) for r in revisions(rows, ["open", "change"]).collect()]
    assert got == [("A", "2025-08-29", 3, 2, ["open", "change"])]


def test_differences_against_a_backfill_match_a_plain_comparison(spark, small):
    import math

    expected = _simulate(small)
    latest = {}
    for r in expected:
        key = (r[2], r[3])
        if key not in latest or (r[1], r[0]) > (latest[key][1], latest[key][0]):
            latest[key] = r
    _, backfill = duckdb_rows(small, sql.daily_report())
    names = ["opening_price_eur", "closing_price_eur", "minimum_price_eur", "maximum_price_eur",
             "daily_traded_volume", "change_prev_closing_pct"]

    def same(a, b):
        if a is None or b is None:
            return a is None and b is None
        return a == b or (isinstance(a, float) and math.isclose(a, b, rel_tol=1e-12))

    want = {}
    first = min(day for _, day in latest)
    for row in backfill:
        pub = latest.get((row[0], row[1]))
        if pub is None:
            # Never published: all values count as changed.
            if row[1] >= first:
                want[(row[0], row[1])] = names
            continue
        changed = [n for n, x, y in zip(names, pub[4:], row[2:]) if not same(x, y)]
        if changed:
            want[(row[0], row[1])] = changed
    got = {(r["ISIN"], r["Date"]): list(r["changed_columns"])
           for r in run_jobs.report_diff_against_backfill(spark, small).collect()}
    assert got == want


def test_bars_are_not_sorted_to_find_their_runs(spark, small):
    from barflow import tables
    from barflow.config import JobConfig
    from barflow.plans.replay import ScheduledRun, plan_schedule, scheduled_reports
    from barflow.sources.store import TableBarSource

    bars, listing = tables.price_bars(spark, small), tables.bar_objects(spark, small)
    run = ScheduledRun(1, dt.datetime(2025, 10, 1), "2025-09-30",
                       JobConfig(first_extract_date="2025-09-01"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As where the planner takes the listing for too large to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for frame in (scheduled_reports(bars, listing, plan_schedule([run], None)),
                      TableBarSource(bars, listing).extract(["2025-09-01", "2025-09-02"])):
            assert "SortMergeJoin" not in frame._jdf.queryExecution().executedPlan().toString()
            assert frame.count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
