"""Replaying a schedule of runs in one distributed job.

Runs depend on each other only through the ledger's set of processed days:
each run's plan is decided by the days earlier successful runs recorded.  The
plans are therefore worked out first, in start order, on that small set (one
entry per calendar day); then the reports of all runs are computed together,
with the run as a leading scope of the report, each run seeing only the
objects of its scanned days that had landed by its start.  Reports are then
written one object per run, and the days of successful runs are recorded.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barflow.config import JobConfig
from barflow.operators.dimension import VersionedTable
from barflow.operators.report import daily_report
from barflow.plans.job import plan_days
from barflow.plans.ledger import Ledger, ledger_rows, processed_dates
from barflow.session import broadcast_if_small, checkpoint_dir
from barflow.sources import sinks
from barflow.sources.store import key_in_dates

RUN = "_run"


@dataclass
class ScheduledRun:
    run_id: int
    started_at: dt.datetime
    as_of: str
    config: JobConfig
    outcome: str = "succeeded"  # or failed_after_report, failed_before_report


@dataclass
class RunPlan:
    run: ScheduledRun
    scanned: list[str]
    recorded: list[str]
    cutoff: str | None


def plan_schedule(runs: list[ScheduledRun], processed: set[dt.date] | None) -> list[RunPlan]:
    """Plans of the runs in start order, each seeing the days earlier successful runs recorded."""
    done = None if processed is None else set(processed)
    plans = []
    for run in sorted(runs, key=lambda r: (r.started_at, r.run_id)):
        if run.outcome == "failed_before_report":
            plans.append(RunPlan(run, [], [], None))
            continue
        scanned, recorded, cutoff = plan_days(done, run.config.first_extract_date, run.as_of,
                                              run.config.lookback_days, run.config.cutoff)
        plans.append(RunPlan(run, scanned, recorded, cutoff))
        if run.outcome == "succeeded" and recorded:
            done = (done or set()) | {dt.date.fromisoformat(d) for d in recorded}
    return plans


def scheduled_reports(bars: DataFrame, listing: DataFrame, plans: list[RunPlan],
                      key_col: str = "source_key") -> DataFrame:
    """The report rows of every planned run, with the run id leading as ``_run``.

    All runs must share column roles and change basis (those of the first).
    """
    spark = bars.sparkSession
    active = [p for p in plans if p.scanned]
    config = active[0].run.config
    scopes = spark.createDataFrame(
        [(p.run.run_id, p.run.started_at, p.cutoff, d) for p in active for d in p.scanned],
        f"{RUN} bigint, _started timestamp_ntz, _cutoff string, _key_day string",
    )
    all_days = sorted({d for p in active for d in p.scanned})
    # Which run sees which object: the listing under the scanned days joined with
    # the runs' key days (a driver-built table of known, calendar-bounded size),
    # kept where the object had landed by the run's start.  Bars then meet this
    # table in a single join, which neither shuffles nor sorts them unless it is large.
    landed = listing.where(key_in_dates("object_key", all_days)).select(
        F.col("object_key").alias(key_col),
        F.col("last_modified").cast("timestamp_ntz").alias("_landed"))
    scope_rows = sum(len(p.scanned) for p in active)
    seen = (landed.join(broadcast_if_small(scopes, scope_rows),
                        F.substring(F.col(key_col), 1, 10) == F.col("_key_day"))
            .where(F.col("_landed") <= F.col("_started"))
            .select(key_col, RUN, "_cutoff"))
    visible = bars.where(key_in_dates(key_col, all_days)).join(
        broadcast_if_small(seen, seen.count()), key_col)
    report = daily_report(visible, src=config.source, tgt=config.target,
                          change_basis=config.change_basis, scope=(RUN, "_cutoff"))
    return report.where(F.col(config.target.date) >= F.col("_cutoff")).drop("_cutoff")


def replay_schedule(spark: SparkSession, bars: DataFrame, listing: DataFrame,
                    runs: list[ScheduledRun], target_root: str, ledger_path: str) -> tuple[DataFrame, list[RunPlan]]:
    """Replay ``runs`` against the ledger at ``ledger_path`` below ``target_root``.

    Writes one stamped report object per run that reports, then appends the
    recorded days of the successful runs to the ledger.  Returns every report
    row written (``_run`` leading) and the plans.
    """
    ledger = Ledger(spark, f"{target_root.rstrip('/')}/{ledger_path}")
    current = ledger.read()
    processed = None
    if current is not None:
        processed = {r[0] for r in processed_dates(current).collect() if r[0] is not None}
    plans = plan_schedule(runs, processed)
    active = [p for p in plans if p.scanned]
    if not active:
        return None, plans
    checkpoint_dir(spark)
    reports = scheduled_reports(bars, listing, plans).checkpoint(eager=True)
    written = {r[0] for r in reports.select(RUN).distinct().collect()}
    for p in active:
        if p.run.run_id not in written:
            continue
        cfg = p.run.config
        path = f"{target_root.rstrip('/')}/{sinks.stamped_key(cfg.report_prefix, p.run.started_at, cfg.trg_format, cfg.report_stamp_format)}"
        sinks.write_table(reports.where(F.col(RUN) == p.run.run_id).drop(RUN), path, cfg.trg_format,
                          mode="errorifexists")
    new_rows = None
    for p in active:
        if p.run.outcome != "succeeded" or not p.recorded:
            continue
        days = spark.createDataFrame([(d,) for d in p.recorded], "d string").select(
            F.to_date("d").alias("record_date"))
        rows = ledger_rows(days, p.run.started_at)
        new_rows = rows if new_rows is None else new_rows.unionByName(rows)
    if new_rows is not None:
        # Validated when the schedule was planned from it.
        ledger.append(new_rows.coalesce(1), validate=False)
    return reports, plans


def merge_reports(reports: DataFrame, keys=("ISIN", "Date"), order_col: str = "started_at",
                  current: DataFrame | None = None) -> DataFrame:
    """Upsert run reports into a cumulative report keyed by ``keys``: the latest run wins.

    A later run's row replaces the stored row entirely, even with a null
    change; keys absent from later runs keep their row; nothing is deleted.
    """
    candidates = reports if current is None else current.unionByName(reports)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc(), F.col("run_id").desc())
    return candidates.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def revisions(rows: DataFrame, value_cols: list[str], keys=("ISIN", "Date"),
              order_col: str = "started_at") -> DataFrame:
    """Per key reported by several runs, each run's row against the previous run's row.

    One row per pair where any of ``value_cols`` differs (null equals null),
    naming the differing columns in ``changed_columns``, in column order.  The
    window holds one row per run that reported the key.
    """
    w = Window.partitionBy(*keys).orderBy(order_col, "run_id")
    lagged = rows.select(
        *keys, "run_id",
        F.lag("run_id").over(w).alias("prev_run_id"),
        *[F.col(c) for c in value_cols],
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in value_cols],
    ).where(F.col("prev_run_id").isNotNull())
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c)) for c in value_cols
    ]))
    out = lagged.select(*keys, "run_id", "prev_run_id", changed.alias("changed_columns"))
    return out.where(F.size("changed_columns") > 0)


def report_differences(published: DataFrame, backfill: DataFrame, value_cols: list[str],
                       keys=("ISIN", "Date")) -> DataFrame:
    """Instrument-days where a published report and a backfill of the same days differ.

    The days compared are those from the first published one on.  ``changed_columns`` names the
    values that differ (null equals null), in column order, and the last value column (the
    change) is shown from both sides.  An instrument-day that only the backfill has was never
    published: ``is_published`` is false and all its values count as changed.
    """
    a = published.select(*keys, F.lit(True).alias("_published"),
                         *[F.col(c).alias(f"_pub_{c}") for c in value_cols])
    b = backfill.select(*keys, *[F.col(c).alias(f"_bf_{c}") for c in value_cols])
    first = published.agg(F.min(keys[-1])).first()[0]
    both = b.where(F.col(keys[-1]) >= F.lit(first)).join(a, list(keys), "left").withColumn(
        "is_published", F.coalesce("_published", F.lit(False)))
    changed = F.array_compact(F.array(*[
        F.when(~F.col("is_published") | ~F.col(f"_pub_{c}").eqNullSafe(F.col(f"_bf_{c}")),
               F.lit(c)) for c in value_cols
    ]))
    out = both.select(*keys, "is_published", changed.alias("changed_columns"),
                      *[F.col(f"_pub_{c}").alias(f"published_{c}") for c in value_cols[-1:]],
                      *[F.col(f"_bf_{c}").alias(f"backfill_{c}") for c in value_cols[-1:]])
    return out.where(F.size("changed_columns") > 0)


def merge_actions(before: DataFrame, after: DataFrame, value_cols: list[str],
                  keys=("ISIN", "Date")) -> DataFrame:
    """The rows of a merged report, each with what the merge did to it, as ``merge_action``.

    ``added`` if ``before`` lacks the key, ``changed`` if any of ``value_cols`` differs (null
    equals null), else ``unchanged``.
    """
    old = before.select(*keys, F.struct(*value_cols).alias("_old"))
    action = F.when(F.col("_old").isNull(), "added").when(
        F.col("_old").eqNullSafe(F.struct(*value_cols)), "unchanged").otherwise("changed")
    return after.join(old, list(keys), "left").select(*keys, *value_cols,
                                                      action.alias("merge_action"))


class CumulativeReport:
    """A stored report of all runs so far, one row per key, the latest run's.

    Rows keep their run's id and start, which decide between runs.  Every merge writes a new
    version of the table.
    """

    def __init__(self, spark: SparkSession, path: str, keys=("ISIN", "Date")):
        self.table = VersionedTable(spark, path)
        self.keys = keys

    def merge(self, reports: DataFrame) -> DataFrame:
        """Merge the rows of one or more runs (``run_id``, ``started_at``, keys and values)."""
        return self.table.commit(merge_reports(reports, self.keys, current=self.table.current()))
