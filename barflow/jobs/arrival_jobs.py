"""Jobs planned by what has landed in the store rather than by the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import tables
from barflow.jobs import sql
from barflow.jobs.reports import REPORT_FIRST_DATE
from barflow.operators.report import report_schema
from barflow.plans.arrivals import ArrivalReport
from barflow.session import new_workspace


def object_arrival_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cumulative report after the scheduled runs brought in objects as they landed.

    ``run_id`` is the latest run that added the row or altered its values.  A run that failed
    before its report has no effect; one that failed after it leaves its objects to the next.
    """
    stored = ArrivalReport(spark, new_workspace(spark, "arrivals"), REPORT_FIRST_DATE)
    bars, listing = tables.price_bars(spark, folder), tables.bar_objects(spark, folder)
    # The run log holds a row or two per calendar day.
    runs = tables.job_runs(spark, folder).where(
        "started_at is not null and outcome <> 'failed_before_report'").select(
        "run_id", F.col("started_at").cast("timestamp_ntz").alias("started_at"),
        "outcome").orderBy("started_at", "run_id").collect()
    for run in runs:
        stored.run(bars, listing, run["run_id"], run["started_at"],
                   record=run["outcome"] == "succeeded")
    report = stored.report.current()
    if report is None:
        return spark.createDataFrame([], report_schema()).select(
            F.lit(None).cast("bigint").alias("run_id"), "*")
    return report


# The report of each run over all objects landed by its start; a row's run is the last at which
# it differs from the run before.
_LANDED = """(SELECT b.*, r.run_id, r.started_at FROM price_bars b
   JOIN (SELECT object_key, min(last_modified) AS landed FROM bar_objects GROUP BY 1) k
     ON b.source_key = k.object_key
   JOIN (SELECT DISTINCT run_id, started_at FROM job_runs
         WHERE outcome <> 'failed_before_report') r ON k.landed <= r.started_at)"""
_VALUES = ("opening_price_eur, closing_price_eur, minimum_price_eur, maximum_price_eur, "
           "daily_traded_volume, change_prev_closing_pct")

OBJECT_ARRIVAL_JOB_SQL = f"""WITH {sql.complete_bars(_LANDED).replace(
    "SELECT ISIN,", "SELECT run_id, started_at, ISIN,")},
daily AS (
  SELECT run_id, started_at, ISIN, "Date",
         first(StartPrice ORDER BY "Time", StartPrice) AS o,
         last(StartPrice ORDER BY "Time", StartPrice) AS c,
         min(MinPrice) AS lo, max(MaxPrice) AS hi,
         CAST(sum(TradedVolume) AS BIGINT) AS v
  FROM complete GROUP BY run_id, started_at, ISIN, "Date"
), lagged AS (
  SELECT *, lag(o) OVER (PARTITION BY run_id, ISIN ORDER BY "Date") AS p FROM daily
), report AS (
  SELECT run_id, started_at, ISIN, "Date", {sql.r2('o')} AS opening_price_eur,
         {sql.r2('c')} AS closing_price_eur, {sql.r2('lo')} AS minimum_price_eur,
         {sql.r2('hi')} AS maximum_price_eur, v AS daily_traded_volume,
         {sql.r2(sql.pct('o', 'p'))} AS change_prev_closing_pct
  FROM lagged WHERE "Date" >= '{REPORT_FIRST_DATE}'
), steps AS (
  SELECT *, lag(run_id) OVER w IS NULL
         OR row({_VALUES}) IS DISTINCT FROM lag(row({_VALUES})) OVER w AS altered
  FROM report WINDOW w AS (PARTITION BY ISIN, "Date" ORDER BY started_at, run_id)
)
SELECT run_id, ISIN, "Date", {_VALUES} FROM steps WHERE altered
QUALIFY row_number() OVER (PARTITION BY ISIN, "Date" ORDER BY started_at DESC, run_id DESC) = 1"""
