"""Ledger and planning jobs over a dataset's ``ingest_ledger`` and ``job_runs``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import tables
from barflow.functions.dates import (
    format_date,
    format_ledger_stamp,
    format_report_stamp,
    parse_date_strict,
)
from barflow.plans import calendar, ledger, planner
from barflow.session import new_workspace

# Parameters of the single-run planning jobs: the configured first date and run date.
FIRST_DATE, AS_OF = "2024-10-01", "2025-09-30"
LOOKBACK_DAYS = 1
# Run time of the jobs that write, and the days ledger_append adds.
RUN_TIME = dt.datetime(2025, 10, 31, 6, 0, 0)
APPEND_FIRST, APPEND_LAST = "2025-09-16", "2025-09-30"
REPORT_PREFIX = "report1/daily_report1_"


def ledger_read(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ledger, validated, with each recorded day parsed."""
    return ledger.ledger_read(tables.ingest_ledger(spark, folder))


LEDGER_READ_SQL = """SELECT source_data, datetime_of_processing,
       CAST(strptime(trim(source_data), '%Y-%m-%d') AS DATE) AS processed_date
FROM ingest_ledger"""


def processed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct days the ledger records as processed."""
    return ledger.processed_dates(tables.ingest_ledger(spark, folder))


PROCESSED_DATES_SQL = f"""SELECT DISTINCT processed_date FROM ({LEDGER_READ_SQL})"""


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Per scheduled run, every day from the day before its first date to its run date."""
    return calendar.date_spine(tables.job_runs(spark, folder), LOOKBACK_DAYS)


DATE_SPINE_SQL = f"""SELECT run_id, CAST(d AS DATE) AS spine_date
FROM job_runs, unnest(generate_series(CAST(first_extract_date AS DATE) - {LOOKBACK_DAYS},
                                      CAST(as_of AS DATE), INTERVAL 1 DAY)) t(d)"""


def _single_run(spark: SparkSession) -> DataFrame:
    return planner.runs_frame(spark, FIRST_DATE, AS_OF)


def missing_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Days from the first date to the run date that the ledger has not recorded."""
    return planner.missing_days(_single_run(spark), tables.ingest_ledger(spark, folder)).select(
        "missing_date"
    )


MISSING_DATES_SQL = f"""SELECT CAST(d AS DATE) AS missing_date
FROM generate_series(DATE '{FIRST_DATE}', DATE '{AS_OF}', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT processed_date FROM ({LEDGER_READ_SQL}))"""


def first_missing_date(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest unprocessed day (null when the ledger is up to date): one row."""
    missing = planner.missing_days(_single_run(spark), tables.ingest_ledger(spark, folder))
    return missing.agg(F.min("missing_date").alias("resume_date"))


FIRST_MISSING_DATE_SQL = f"""SELECT min(missing_date) AS resume_date FROM ({MISSING_DATES_SQL})"""


def incremental_plan(spark: SparkSession, folder: str) -> DataFrame:
    """For each scheduled run, the days it scans, judged against the stored ledger."""
    return planner.incremental_plan(tables.job_runs(spark, folder),
                                    tables.ingest_ledger(spark, folder), LOOKBACK_DAYS)


_RUN_PLAN_SQL = f"""WITH done AS (SELECT DISTINCT processed_date FROM ({LEDGER_READ_SQL})),
runs AS (SELECT run_id, CAST(first_extract_date AS DATE) AS f, CAST(as_of AS DATE) AS a
         FROM job_runs),
missing AS (
  SELECT run_id, min(CAST(d AS DATE)) AS resume
  FROM runs, unnest(generate_series(f, a, INTERVAL 1 DAY)) t(d)
  WHERE CAST(d AS DATE) NOT IN (SELECT processed_date FROM done)
  GROUP BY run_id
),
plan AS (
  SELECT r.run_id, CAST(d AS DATE) AS scan_date, r.f AS cutoff
  FROM runs r JOIN missing m ON r.run_id = m.run_id,
       unnest(generate_series(m.resume - {LOOKBACK_DAYS}, r.a, INTERVAL 1 DAY)) t(d)
)"""

INCREMENTAL_PLAN_SQL = _RUN_PLAN_SQL + """
SELECT run_id, scan_date, cutoff, scan_date >= cutoff AS record FROM plan"""


def dates_to_record(spark: SparkSession, folder: str) -> DataFrame:
    """For each scheduled run, the scanned days it adds to the ledger."""
    return planner.dates_to_record(incremental_plan(spark, folder))


DATES_TO_RECORD_SQL = _RUN_PLAN_SQL + """
SELECT run_id, scan_date AS record_date FROM plan WHERE scan_date >= cutoff"""


def ledger_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append recorded days, with one shared run stamp, to a copy of the stored ledger."""
    store = ledger.Ledger(spark, new_workspace(spark, "ledger") + "/meta_file.csv")
    store.import_rows(tables.ingest_ledger(spark, folder))
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(APPEND_FIRST)), F.to_date(F.lit(APPEND_LAST))))
        .alias("record_date")
    )
    store.append_days(days, RUN_TIME)
    return store.read()


LEDGER_APPEND_SQL = f"""SELECT source_data, datetime_of_processing FROM ingest_ledger
UNION ALL
SELECT strftime(d, '%Y-%m-%d'), '{RUN_TIME.strftime(ledger.STAMP_FORMAT)}'
FROM generate_series(DATE '{APPEND_FIRST}', DATE '{APPEND_LAST}', INTERVAL 1 DAY) t(d)"""


def format_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's date, ledger stamp and report object name as text."""
    runs = tables.job_runs(spark, folder)
    return runs.select(
        "run_id",
        format_date(parse_date_strict("as_of")).alias("as_of_text"),
        format_ledger_stamp("started_at").alias("stamp"),
        F.concat(F.lit(REPORT_PREFIX), format_report_stamp("started_at"), F.lit("."),
                 F.col("trg_format")).alias("report_key"),
    )


FORMAT_DATES_SQL = f"""SELECT run_id, strftime(CAST(as_of AS DATE), '%Y-%m-%d') AS as_of_text,
       strftime(started_at, '%Y-%m-%d %H%M%S') AS stamp,
       '{REPORT_PREFIX}' || strftime(started_at, '%Y%m%d_%H%M%S') || '.' || trg_format AS report_key
FROM job_runs"""


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's first date, look-back date and run date, parsed strictly."""
    runs = tables.job_runs(spark, folder)
    first = parse_date_strict("first_extract_date")
    return runs.select(
        "run_id",
        first.alias("first_date"),
        F.date_sub(first, LOOKBACK_DAYS).alias("lookback_date"),
        parse_date_strict("as_of").alias("as_of_date"),
    )


PARSE_DATES_SQL = f"""SELECT run_id, CAST(first_extract_date AS DATE) AS first_date,
       CAST(first_extract_date AS DATE) - {LOOKBACK_DAYS} AS lookback_date,
       CAST(as_of AS DATE) AS as_of_date
FROM job_runs"""


def ledger_gap_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Unrecorded days as maximal ranges of consecutive days."""
    missing = planner.missing_days(_single_run(spark), tables.ingest_ledger(spark, folder))
    return planner.gap_ranges(missing, scope_cols=("run_id",)).select("gap_start", "gap_end", "days")


LEDGER_GAP_RANGES_SQL = f"""WITH m AS ({MISSING_DATES_SQL}),
i AS (SELECT missing_date, missing_date - CAST(row_number() OVER (ORDER BY missing_date) AS INTEGER)
             AS island FROM m)
SELECT min(missing_date) AS gap_start, max(missing_date) AS gap_end, CAST(count(*) AS INTEGER) AS days
FROM i GROUP BY island"""


# Longest catch-up run, in reported days.
CATCHUP_MAX_DAYS = 7


def ledger_gap_catchup_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The catch-up runs that would fill the ledger's gaps, a week of days per run at most."""
    missing = planner.missing_days(_single_run(spark), tables.ingest_ledger(spark, folder))
    gaps = planner.gap_ranges(missing, scope_cols=("run_id",))
    return planner.catchup_runs(gaps, CATCHUP_MAX_DAYS, LOOKBACK_DAYS)


LEDGER_GAP_CATCHUP_PLAN_SQL = f"""WITH g AS ({LEDGER_GAP_RANGES_SQL}),
r AS (
  SELECT gap_start, gap_end, CAST(s AS DATE) AS report_first
  FROM g, unnest(generate_series(CAST(gap_start AS TIMESTAMP), CAST(gap_end AS TIMESTAMP),
                                 INTERVAL {CATCHUP_MAX_DAYS} DAY)) t(s)
)
SELECT gap_start, least(report_first + {CATCHUP_MAX_DAYS - 1}, gap_end) AS run_as_of, report_first,
       report_first - {LOOKBACK_DAYS} AS scan_first,
       CAST(least(report_first + {CATCHUP_MAX_DAYS - 1}, gap_end) - report_first + 1 AS INTEGER) AS days
FROM r"""
