"""The incremental report job: plan, extract, report, publish, record.

One run:

1. reads the ledger (a missing ledger means nothing was processed; a ledger
   without ``source_data`` fails the run before anything is written);
2. plans the days to scan and record (see :mod:`barflow.plans.planner`); with
   nothing missing it stops, writing nothing;
3. extracts the bars of the objects under the scanned days;
4. builds the daily report, cut at the plan's cutoff;
5. publishes it under a run-stamped name unless it is empty;
6. appends the recorded days to the ledger, after the report, even when the
   report was empty.

The report is checkpointed once, to the cluster's checkpoint folder, so that
the emptiness check, the write and the caller reuse it without recomputing
the scan, and so that a lost executor does not replay the whole lineage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.config import JobConfig
from barflow.operators.report import daily_report, report_schema
from barflow.plans.ledger import Ledger
from barflow.plans.calendar import BadDateRange
from barflow.plans.ledger import processed_dates
from barflow.session import checkpoint_dir
from barflow.sources.sinks import publish_report


@dataclass
class RunResult:
    """What one run did: its report rows, the object it wrote, the days it scanned and recorded."""

    report: DataFrame
    report_path: str | None
    scanned: list[str]
    recorded: list[str]
    cutoff: str | None


def plan_days(processed: set[dt.date] | None, first: str, as_of: str, lookback_days: int = 1,
              cutoff: str = "configured") -> tuple[list[str], list[str], str | None]:
    """(scanned days, recorded days, cutoff) of one run, from the set of processed days.

    The same rules as :func:`barflow.plans.planner.incremental_plan`, for a single
    run whose ledger has already been reduced to its distinct days.
    """
    f, a = dt.date.fromisoformat(first), dt.date.fromisoformat(as_of)
    if f > a:
        raise BadDateRange(f"bad date range: first date {first} is after the run date {as_of}")
    days = [f + dt.timedelta(days=i) for i in range((a - f).days + 1)]
    missing = days if processed is None else [d for d in days if d not in processed]
    if not missing:
        return [], [], None
    resume = min(missing)
    start = resume - dt.timedelta(days=lookback_days)
    scanned = [start + dt.timedelta(days=i) for i in range((a - start).days + 1)]
    cut = f if cutoff == "configured" else resume
    return ([d.isoformat() for d in scanned], [d.isoformat() for d in scanned if d >= cut],
            cut.isoformat())


def plan_run(spark: SparkSession, ledger: DataFrame | None, config: JobConfig,
             as_of: str) -> tuple[list[str], list[str], str | None]:
    """(scanned days, recorded days, cutoff) of one run, as ``YYYY-MM-DD`` text.

    The ledger is reduced to its distinct processed days on the executors; that
    set has at most one row per calendar day, so bringing it to the driver is
    bounded by the calendar, not by the data.
    """
    processed = None
    if ledger is not None:
        processed = {r[0] for r in processed_dates(ledger).collect() if r[0] is not None}
    return plan_days(processed, config.first_extract_date, as_of, config.lookback_days,
                     config.cutoff)


def run_incremental(spark: SparkSession, source, target_root: str, config: JobConfig,
                    as_of: str, run_ts: dt.datetime, visible_at: dt.datetime | None = None,
                    before_ledger: Callable[[], None] | None = None) -> RunResult:
    """Run the job once against ``source``, writing below ``target_root``.

    ``visible_at`` limits the run to objects landed by then.  ``before_ledger``
    is called between the report write and the ledger append (for example to
    stop a run there); an exception from it leaves the ledger unchanged.
    """
    ledger = Ledger(spark, f"{target_root.rstrip('/')}/{config.ledger_path}")
    current = ledger.read()
    scanned, recorded, cutoff = plan_run(spark, current, config, as_of)
    if not scanned:
        empty = spark.createDataFrame([], report_schema(config.target))
        return RunResult(empty, None, [], [], None)
    bars = source.extract(scanned, visible_at=visible_at)
    report = daily_report(bars, cutoff=cutoff, src=config.source, tgt=config.target,
                          change_basis=config.change_basis)
    checkpoint_dir(spark)
    report = report.checkpoint(eager=True)
    path = publish_report(report, target_root, config.report_prefix, run_ts, config.trg_format,
                          config.report_stamp_format)
    if before_ledger is not None:
        before_ledger()
    if recorded:
        days = spark.createDataFrame([(d,) for d in recorded], "d string").select(
            F.to_date("d").alias("record_date"))
        # The ledger was read and validated when the run was planned.
        ledger.append_days(days, run_ts, validate=False)
    return RunResult(report, path, scanned, recorded, cutoff)
