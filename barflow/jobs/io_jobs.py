"""Source and sink jobs: scanning, extracting by date, writing and publishing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import tables
from barflow.config import PUBLISHED_TARGET, TargetColumns
from barflow.jobs.ledger_jobs import RUN_TIME
from barflow.jobs.reports import DAILY_REPORT_SQL, daily_report
from barflow.operators.report import report_schema, shape_report_columns
from barflow.session import new_workspace
from barflow.sources import sinks
from barflow.sources.csv_objects import bar_schema_with_key
from barflow.sources.store import TableBarSource

# Planned dates of extract_by_dates: a week of April 2025, weekend included.
EXTRACT_DATES = [f"2025-04-{d}" for d in range(14, 21)]
# Day written by sink_guarded, and a day without bars.
GUARDED_DAY, EMPTY_DAY = "2025-01-02", "2025-12-25"
REPORT_PREFIX = "report1/daily_report1_"


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """The stored bar table, read as it is."""
    return sinks.read_table(spark, tables.table_path(folder, "price_bars"), "parquet")


SCAN_PARQUET_SQL = "SELECT * FROM price_bars"


def extract_by_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every bar of the objects stored under a list of planned dates."""
    source = TableBarSource(tables.price_bars(spark, folder), tables.bar_objects(spark, folder))
    return source.extract(EXTRACT_DATES)


_DATES_SQL = ", ".join(f"'{d}'" for d in EXTRACT_DATES)
EXTRACT_BY_DATES_SQL = f"""SELECT * FROM price_bars
WHERE substr(source_key, 1, 10) IN ({_DATES_SQL})
  AND source_key IN (SELECT object_key FROM bar_objects)"""


def sink_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the bars as CSV with a header, replacing the target, and read them back."""
    path = new_workspace(spark, "sink-csv") + "/bars.csv"
    sinks.write_table(tables.price_bars(spark, folder), path, "csv", mode="overwrite")
    return sinks.read_table(spark, path, "csv", schema=bar_schema_with_key())


SINK_CSV_SQL = """SELECT ISIN, Mnemonic, SecurityDesc, SecurityType, Currency, SecurityID, "Date", "Time",
       CASE WHEN isnan(StartPrice) THEN NULL ELSE StartPrice END AS StartPrice,
       CASE WHEN isnan(MaxPrice) THEN NULL ELSE MaxPrice END AS MaxPrice,
       CASE WHEN isnan(MinPrice) THEN NULL ELSE MinPrice END AS MinPrice,
       CASE WHEN isnan(EndPrice) THEN NULL ELSE EndPrice END AS EndPrice,
       TradedVolume, NumberOfTrades, source_key
FROM price_bars"""


def sink_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write the bars as Parquet, replacing the target, and read them back."""
    path = new_workspace(spark, "sink-parquet") + "/bars.parquet"
    sinks.write_table(tables.price_bars(spark, folder), path, "parquet", mode="overwrite")
    return sinks.read_table(spark, path, "parquet")


SINK_PARQUET_SQL = "SELECT * FROM price_bars"


def sink_guarded(spark: SparkSession, folder: str) -> DataFrame:
    """Guarded writes to one target: a day's bars, then an empty table, then a bad format.

    Only the first write lands: the empty table writes nothing and the unknown
    format is rejected before anything is written.
    """
    bars = tables.price_bars(spark, folder)
    path = new_workspace(spark, "sink-guarded") + "/bars"
    sinks.write_guarded(bars.where(F.col("Date") == GUARDED_DAY), path, "parquet", mode="overwrite")
    sinks.write_guarded(bars.where(F.col("Date") == EMPTY_DAY), path, "parquet", mode="overwrite")
    try:
        sinks.write_guarded(bars.where(F.col("Date") == GUARDED_DAY), path, "narcuet",
                            mode="overwrite")
    except sinks.WrongFormat:
        pass
    else:
        raise AssertionError("an unknown format must be rejected")
    return sinks.read_table(spark, path, "parquet")


SINK_GUARDED_SQL = f"""SELECT * FROM price_bars WHERE "Date" = '{GUARDED_DAY}'"""


def publish_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the daily report under a run-stamped Parquet object and read it back."""
    root = new_workspace(spark, "publish")
    # Checkpointed: the emptiness check and the write both read it.
    report = shape_report_columns(daily_report(spark, folder), PUBLISHED_TARGET).checkpoint()
    path = sinks.publish_report(report, root, REPORT_PREFIX, RUN_TIME, "parquet")
    if path is None:
        return spark.createDataFrame([], report_schema())
    written = sinks.read_table(spark, path, "parquet", schema=report_schema(PUBLISHED_TARGET))
    return shape_report_columns(written, TargetColumns(), current=PUBLISHED_TARGET)


PUBLISH_REPORT_SQL = DAILY_REPORT_SQL
