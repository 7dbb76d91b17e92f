"""Job runs over a dataset: incremental runs, backfills, replays, merges and recovery.

The dataset's ``price_bars`` and ``bar_objects`` stand for the source store (the
bars of each listed object), and ``ingest_ledger`` for the ledger the runs
start from.  Each job writes its reports and ledger in a fresh folder under the
session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import tables
from barflow.config import PUBLISHED_TARGET, JobConfig, TargetColumns
from barflow.jobs import sql
from barflow.jobs.reports import daily_report
from barflow.operators.report import report_schema, shape_report_columns
from barflow.plans.backfill import chunked_backfill as run_chunks
from barflow.plans.backfill import late_days, month_windows, rebuild_late_days
from barflow.plans.job import RunResult, run_incremental
from barflow.plans.ledger import Ledger
from barflow.plans.replay import (
    RUN,
    CumulativeReport,
    ScheduledRun,
    merge_actions,
    merge_reports,
    replay_schedule,
    report_differences,
    revisions,
)
from barflow.session import broadcast_if_small, new_workspace
from barflow.sources import sinks
from barflow.sources.store import TableBarSource

FIRST_DATE, AS_OF = "2024-10-01", "2025-09-30"
RUN_TIME = dt.datetime(2025, 10, 31, 6, 0, 0)
RERUN_TIME = dt.datetime(2025, 10, 31, 7, 0, 0)
RESUME_AS_OF = "2025-09-29"
LEDGER_FILE = "meta_file.csv"
REPORT_COLUMNS = TargetColumns()


class LoadInterrupted(RuntimeError):
    """A run stopped after publishing its report and before recording its days."""


def _source(spark: SparkSession, folder: str) -> TableBarSource:
    return TableBarSource(tables.price_bars(spark, folder), tables.bar_objects(spark, folder))


def _seeded_root(spark: SparkSession, folder: str, label: str, ledger_path: str = LEDGER_FILE) -> str:
    root = new_workspace(spark, label)
    Ledger(spark, f"{root}/{ledger_path}").import_rows(tables.ingest_ledger(spark, folder))
    return root


def _as_report(result: RunResult, config: JobConfig) -> DataFrame:
    return shape_report_columns(result.report, REPORT_COLUMNS, current=config.target)


def incremental_job(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run against the stored ledger: the report rows it publishes."""
    root = _seeded_root(spark, folder, "incremental")
    config = JobConfig(first_extract_date=FIRST_DATE)
    result = run_incremental(spark, _source(spark, folder), root, config, AS_OF, RUN_TIME)
    return _as_report(result, config)


def _scan_report_sql(scan_first: str, scan_last: str, cutoff: str) -> str:
    return sql.daily_report(
        f"""(SELECT * FROM price_bars WHERE substr(source_key, 1, 10) BETWEEN {scan_first}
             AND {scan_last} AND source_key IN (SELECT object_key FROM bar_objects))""",
        cutoff=cutoff,
    )


_RESUME_SQL = f"""(SELECT min(CAST(d AS DATE)) FROM generate_series(DATE '{FIRST_DATE}', DATE '{{as_of}}',
    INTERVAL 1 DAY) t(d) WHERE CAST(d AS DATE) NOT IN
    (SELECT CAST(strptime(trim(source_data), '%Y-%m-%d') AS DATE) FROM ingest_ledger))"""


def _resume_scan_first(as_of: str) -> str:
    return f"strftime({_RESUME_SQL.format(as_of=as_of)} - 1, '%Y-%m-%d')"


INCREMENTAL_JOB_SQL = _scan_report_sql(_resume_scan_first(AS_OF), f"'{AS_OF}'", FIRST_DATE)


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger after a run published its report and recorded its days."""
    root = _seeded_root(spark, folder, "load")
    config = JobConfig(first_extract_date=FIRST_DATE)
    run_incremental(spark, _source(spark, folder), root, config, AS_OF, RUN_TIME)
    return Ledger(spark, f"{root}/{LEDGER_FILE}").read()


LOAD_REPORT_SQL = f"""SELECT source_data, datetime_of_processing FROM ingest_ledger
UNION ALL
SELECT strftime(d, '%Y-%m-%d'), '{RUN_TIME.strftime('%Y-%m-%d %H%M%S')}'
FROM generate_series({_RESUME_SQL.format(as_of=AS_OF)} - 1, DATE '{AS_OF}', INTERVAL 1 DAY) t(d)"""


def backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """A first run with no ledger: every day from the first date, and a new ledger."""
    root = new_workspace(spark, "backfill")
    config = JobConfig(first_extract_date=FIRST_DATE)
    result = run_incremental(spark, _source(spark, folder), root, config, AS_OF, RUN_TIME)
    return _as_report(result, config)


_FIRST_MINUS_ONE = (dt.date.fromisoformat(FIRST_DATE) - dt.timedelta(days=1)).isoformat()
BACKFILL_JOB_SQL = _scan_report_sql(f"'{_FIRST_MINUS_ONE}'", f"'{AS_OF}'", FIRST_DATE)


def rerun_up_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """A second run after the ledger is complete: no report rows, nothing written."""
    root = _seeded_root(spark, folder, "rerun")
    config = JobConfig(first_extract_date=FIRST_DATE)
    source = _source(spark, folder)
    run_incremental(spark, source, root, config, AS_OF, RUN_TIME)
    second = run_incremental(spark, source, root, config, AS_OF, RERUN_TIME)
    if second.report_path is not None or second.recorded:
        raise AssertionError("a run with nothing missing must write nothing")
    return _as_report(second, config)


RERUN_UP_TO_DATE_SQL = INCREMENTAL_JOB_SQL + "\nLIMIT 0"


def restart_after_failed_load(spark: SparkSession, folder: str) -> DataFrame:
    """A run that failed after publishing, then its restart: the restart's report rows."""
    root = _seeded_root(spark, folder, "restart")
    config = JobConfig(first_extract_date=FIRST_DATE)
    source = _source(spark, folder)

    def interrupt() -> None:
        raise LoadInterrupted("stopped before recording the days")

    try:
        run_incremental(spark, source, root, config, AS_OF, RUN_TIME, before_ledger=interrupt)
    except LoadInterrupted:
        pass
    second = run_incremental(spark, source, root, config, AS_OF, RERUN_TIME)
    return _as_report(second, config)


RESTART_AFTER_FAILED_LOAD_SQL = INCREMENTAL_JOB_SQL


def ledger_after_two_runs(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """The ledger below ``root`` after two runs for successive days, the second planned from what the first recorded."""
    config = JobConfig(first_extract_date=FIRST_DATE)
    source = _source(spark, folder)
    run_incremental(spark, source, root, config, RESUME_AS_OF, RUN_TIME)
    run_incremental(spark, source, root, config, AS_OF, RERUN_TIME)
    return Ledger(spark, f"{root}/{LEDGER_FILE}").read()


def resume_cutoff_report(spark: SparkSession, folder: str) -> DataFrame:
    """A run reporting from its resume day, not from the configured first date."""
    root = _seeded_root(spark, folder, "resume-cutoff")
    config = JobConfig(first_extract_date=FIRST_DATE, cutoff="resume")
    result = run_incremental(spark, _source(spark, folder), root, config, RESUME_AS_OF, RUN_TIME)
    return _as_report(result, config)


RESUME_CUTOFF_REPORT_SQL = f"""WITH r AS ({_scan_report_sql(_resume_scan_first(RESUME_AS_OF),
                                            f"'{RESUME_AS_OF}'", FIRST_DATE)})
SELECT * FROM r WHERE "Date" >= strftime({_RESUME_SQL.format(as_of=RESUME_AS_OF)}, '%Y-%m-%d')"""

# A configuration with lower-case keys, CSV output and the ledger in another place.
CONFIGURED_TARGET = TargetColumns(isin="isin", date="date")
CONFIGURED = JobConfig(first_extract_date=FIRST_DATE, trg_format="csv",
                       ledger_path="meta/ledger.csv", target=CONFIGURED_TARGET)


def configured_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """A backfill under a configuration that renames columns, writes CSV and moves the ledger."""
    root = new_workspace(spark, "configured")
    result = run_incremental(spark, _source(spark, folder), root, CONFIGURED, AS_OF, RUN_TIME)
    if result.report_path is None:
        return result.report
    return sinks.read_table(spark, result.report_path, "csv", schema=report_schema(CONFIGURED_TARGET))


CONFIGURED_REPORT_RUN_SQL = f"""SELECT ISIN AS isin, "Date" AS date, opening_price_eur,
       closing_price_eur, minimum_price_eur, maximum_price_eur, daily_traded_volume,
       change_prev_closing_pct
FROM ({BACKFILL_JOB_SQL})"""


def replay_runs(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """Replay the scheduled runs in start order from the stored ledger.

    Each run sees only objects landed by its start.  A run that failed before
    its report has no effect; one that failed after it publishes its report but
    records nothing.  Returns every report row written, tagged with ``run_id``
    and ``started_at``, and the folder the runs wrote to.
    """
    root = _seeded_root(spark, folder, "replay")
    runs = [
        ScheduledRun(r["run_id"], r["started_at"], r["as_of"],
                     JobConfig(first_extract_date=r["first_extract_date"], trg_format=r["trg_format"]),
                     r["outcome"])
        for r in tables.job_runs(spark, folder).collect()
    ]
    reports, plans = replay_schedule(spark, tables.price_bars(spark, folder),
                                     tables.bar_objects(spark, folder), runs, root, LEDGER_FILE)
    if reports is None:
        empty = spark.createDataFrame([], report_schema())
        return empty.select(F.lit(None).cast("bigint").alias("run_id"),
                            F.lit(None).cast("timestamp_ntz").alias("started_at"), "*"), root
    starts = spark.createDataFrame([(p.run.run_id, p.run.started_at) for p in plans],
                                   "run_id bigint, started_at timestamp_ntz")
    tagged = reports.select(F.col(RUN).alias("run_id"), *[
        F.col(a).alias(b) for a, b in zip(PUBLISHED_TARGET.ordered, REPORT_COLUMNS.ordered)])
    # One row per scheduled run, built on the driver: its size is known.
    return tagged.join(broadcast_if_small(starts, len(plans)), "run_id").select(
        "run_id", "started_at", *REPORT_COLUMNS.ordered), root


def replay_job_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every report row written by the replayed scheduled runs, tagged with the run."""
    rows, _ = replay_runs(spark, folder)
    return rows.drop("started_at")


def _cumulative_report(spark: SparkSession, folder: str) -> CumulativeReport:
    """The stored report of the replayed runs, merged run by run."""
    rows, root = replay_runs(spark, folder)
    stored = CumulativeReport(spark, f"{root}/cumulative_report")
    runs = rows.select("started_at", "run_id").distinct().orderBy("started_at", "run_id").collect()
    for run in runs:
        stored.merge(rows.where(F.col("run_id") == run["run_id"]))
    if not runs:
        stored.merge(rows)
    return stored


def cumulative_report_merge(spark: SparkSession, folder: str) -> DataFrame:
    """One cumulative report of every replayed run's rows, merged by (ISIN, Date) run by run."""
    return _cumulative_report(spark, folder).table.current().drop("started_at")


def merge_backfill(stored: CumulativeReport, report: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Merge a backfill's report into a stored cumulative report, and tell what that did to each row."""
    before = stored.table.current()
    last = before.agg(F.max("run_id")).first()[0] or 0
    after = stored.merge(report.select(
        F.lit(last + 1).cast("bigint").alias("run_id"),
        F.lit(run_ts).cast("timestamp_ntz").alias("started_at"), "*"))
    return merge_actions(before, after, REPORT_COLUMNS.ordered[2:])


def cumulative_report_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The replayed runs' cumulative report after a full backfill was merged into it.

    The backfill fills gaps and puts outdated rows right; ``merge_action`` tells which.
    """
    return merge_backfill(_cumulative_report(spark, folder), backfill_job(spark, folder), RUN_TIME)


def report_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows that changed between successive runs reporting the same instrument-day."""
    rows, _ = replay_runs(spark, folder)
    return revisions(rows, REPORT_COLUMNS.ordered[2:])


def report_diff_against_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Where the cumulative report of the replayed runs differs from a full backfill.

    Resumed runs see only their scanned days, so an instrument whose previous
    trading day lies before a run's look-back gets no change where a backfill
    has one; this lists such instrument-days and the values that differ.
    """
    rows, _ = replay_runs(spark, folder)
    published = merge_reports(rows).drop("started_at", "run_id")
    return report_differences(published, daily_report(spark, folder), REPORT_COLUMNS.ordered[2:])


# Look-back of the chunked backfill: a week before each month.
CHUNK_LOOKBACK_DAYS = 7


def chunked_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The whole span backfilled as monthly windows with a week of look-back each."""
    root = new_workspace(spark, "chunked")
    config = JobConfig(first_extract_date=FIRST_DATE)
    report = run_chunks(spark, _source(spark, folder), root, config, FIRST_DATE, AS_OF,
                        CHUNK_LOOKBACK_DAYS, RUN_TIME)
    return shape_report_columns(report, REPORT_COLUMNS, current=config.target)


def _chunk_sql() -> str:
    parts = []
    for first, last in month_windows(FIRST_DATE, AS_OF):
        scan_first = (dt.date.fromisoformat(first) - dt.timedelta(days=CHUNK_LOOKBACK_DAYS)).isoformat()
        parts.append(f"""SELECT * FROM ({_scan_report_sql(f"'{scan_first}'", f"'{last}'", first)})
WHERE "Date" <= '{last}'""")
    return "\nUNION ALL\n".join(parts)


CHUNKED_BACKFILL_SQL = _chunk_sql()


def reprocess_late_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilt report rows of the days whose objects landed after the day was processed."""
    days = late_days(tables.ingest_ledger(spark, folder), tables.bar_objects(spark, folder))
    listed = [r["d"] for r in days.select(F.date_format("late_date", "yyyy-MM-dd").alias("d"))
              .orderBy("d").collect()]
    config = JobConfig(first_extract_date=FIRST_DATE)
    source = _source(spark, folder)
    bars = source.extract(sorted({
        (dt.date.fromisoformat(d) - dt.timedelta(days=k)).isoformat() for d in listed for k in (0, 1)
    }))
    report = rebuild_late_days(bars, listed, config)
    return shape_report_columns(report, REPORT_COLUMNS, current=config.target)


_STAMP_SQL = ("coalesce(try_strptime(datetime_of_processing, '%Y-%m-%d %H:%M:%S'), "
              "try_strptime(datetime_of_processing, '%Y-%m-%d %H%M%S'))")

REPROCESS_LATE_DATES_SQL = f"""WITH processed AS (
  SELECT CAST(strptime(trim(source_data), '%Y-%m-%d') AS DATE) AS d, max({_STAMP_SQL}) AS s
  FROM ingest_ledger GROUP BY 1
), late AS (
  SELECT DISTINCT p.d FROM bar_objects o JOIN processed p
    ON CAST(substr(o.object_key, 1, 10) AS DATE) = p.d
  WHERE o.last_modified > p.s
), {sql.complete_bars(
    "(SELECT b.*, strftime(l.d, '%Y-%m-%d') AS target FROM price_bars b JOIN late l "
    "ON substr(b.source_key, 1, 10) IN (strftime(l.d, '%Y-%m-%d'), strftime(l.d - 1, '%Y-%m-%d')) "
    "WHERE b.source_key IN (SELECT object_key FROM bar_objects))").replace(
    "SELECT ISIN,", "SELECT target, ISIN,")},
daily AS (
  SELECT target, ISIN, "Date",
         first(StartPrice ORDER BY "Time", StartPrice) AS o,
         last(StartPrice ORDER BY "Time", StartPrice) AS c,
         min(MinPrice) AS lo, max(MaxPrice) AS hi,
         CAST(sum(TradedVolume) AS BIGINT) AS v
  FROM complete GROUP BY target, ISIN, "Date"
), lagged AS (
  SELECT *, lag(o) OVER (PARTITION BY target, ISIN ORDER BY "Date") AS p FROM daily
)
SELECT ISIN, "Date", {sql.r2('o')} AS opening_price_eur, {sql.r2('c')} AS closing_price_eur,
       {sql.r2('lo')} AS minimum_price_eur, {sql.r2('hi')} AS maximum_price_eur,
       v AS daily_traded_volume, {sql.r2(sql.pct('o', 'p'))} AS change_prev_closing_pct
FROM lagged WHERE "Date" = target"""
