"""Run plans: which days a run scans, from which day it reports, and which it records.

For a run with configured first date ``first`` and run date ``as_of``:

* missing days are the days of [first, as_of] the ledger has not recorded;
* the run resumes at the earliest missing day (or at ``first`` with no ledger);
* it scans from ``resume - lookback`` to ``as_of``, processed days included;
* it reports from ``first`` (``cutoff="configured"``) or from the resume day
  (``cutoff="resume"``), and records every scanned day on or after that cutoff;
* with nothing missing the plan is empty and the run does nothing.

Plans are small (a row per run and day) and are computed as DataFrames for any
number of runs at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.functions.dates import parse_date_strict
from barflow.plans.calendar import checked_days
from barflow.plans.ledger import processed_dates


def runs_frame(spark: SparkSession, first: str, as_of: str, run_id: int = 0) -> DataFrame:
    """A one-run parameter table."""
    return spark.createDataFrame(
        [(run_id, first, as_of)], "run_id bigint, first_extract_date string, as_of string"
    )


def _parsed_runs(runs: DataFrame) -> DataFrame:
    return runs.select(
        "run_id",
        parse_date_strict("first_extract_date").alias("_first"),
        parse_date_strict("as_of").alias("_as_of"),
    )


def missing_days(runs: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Per run, the days of [first, as_of] that the ledger has not recorded."""
    parsed = _parsed_runs(runs)
    days = parsed.select("run_id", F.explode(checked_days(F.col("_first"), F.col("_as_of")))
                         .alias("missing_date"))
    if ledger is None:
        return days
    done = processed_dates(ledger).withColumnRenamed("processed_date", "missing_date")
    return days.join(done, "missing_date", "left_anti").select("run_id", "missing_date")


def resume_days(runs: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """Per run, the earliest missing day (``resume_date``); runs with none are absent."""
    return missing_days(runs, ledger).groupBy("run_id").agg(
        F.min("missing_date").alias("resume_date")
    )


def incremental_plan(runs: DataFrame, ledger: DataFrame | None, lookback_days: int = 1,
                     cutoff: str = "configured") -> DataFrame:
    """Per run and scanned day: ``run_id, scan_date, cutoff, record``."""
    if cutoff not in ("configured", "resume"):
        raise ValueError(f"cutoff must be 'configured' or 'resume', not {cutoff!r}")
    parsed = _parsed_runs(runs)
    resumed = parsed.join(resume_days(runs, ledger), "run_id", "inner")
    cut = F.col("_first") if cutoff == "configured" else F.col("resume_date")
    scans = resumed.select(
        "run_id",
        F.explode(F.sequence(F.date_sub("resume_date", lookback_days), F.col("_as_of")))
        .alias("scan_date"),
        cut.alias("cutoff"),
    )
    return scans.withColumn("record", F.col("scan_date") >= F.col("cutoff"))


def dates_to_record(plan: DataFrame) -> DataFrame:
    """The planned days a run adds to the ledger."""
    return plan.where("record").select("run_id", F.col("scan_date").alias("record_date"))


def gap_ranges(missing: DataFrame, date_col: str = "missing_date",
               scope_cols: tuple[str, ...] = ()) -> DataFrame:
    """Maximal runs of consecutive missing days: ``gap_start, gap_end, days``.

    Consecutive days share ``day - rank``; the window runs per scope (a run's
    own calendar), whose size is bounded by the calendar, not by the data.
    """
    w = Window.partitionBy(*scope_cols).orderBy(date_col) if scope_cols else Window.orderBy(date_col)
    islands = missing.withColumn("_island", F.date_sub(F.col(date_col), F.row_number().over(w)))
    return islands.groupBy(*scope_cols, "_island").agg(
        F.min(date_col).alias("gap_start"),
        F.max(date_col).alias("gap_end"),
        F.count(F.lit(1)).cast("int").alias("days"),
    ).drop("_island")


def catchup_runs(gaps: DataFrame, max_days: int, lookback_days: int = 1) -> DataFrame:
    """Split each gap of unrecorded days into runs that report at most ``max_days`` days.

    ``gaps`` holds ``gap_start, gap_end`` (as from :func:`gap_ranges`).  Each run
    is ``gap_start, run_as_of`` (its run date), ``report_first`` (its first
    reported day), ``scan_first`` (``report_first`` less the look-back) and
    ``days`` (reported days).  Runs of a gap follow each other, so each run's
    look-back day was reported by the run before it.
    """
    if max_days < 1:
        raise ValueError("max_days must be at least 1")
    starts = gaps.select(
        "gap_start", "gap_end",
        F.explode(F.sequence(F.col("gap_start"), F.col("gap_end"),
                             F.expr(f"INTERVAL {int(max_days)} DAYS"))).alias("report_first"),
    )
    ends = F.least(F.date_add("report_first", max_days - 1), F.col("gap_end"))
    return starts.select(
        "gap_start",
        ends.alias("run_as_of"),
        "report_first",
        F.date_sub("report_first", lookback_days).alias("scan_first"),
        (F.datediff(ends, F.col("report_first")) + 1).cast("int").alias("days"),
    )
