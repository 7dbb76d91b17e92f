"""Streaming jobs over a dataset folder: stored tables consumed as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow import tables
from barflow.jobs import sql
from barflow.jobs.audits import LATE_OBJECTS_SQL
from barflow.jobs.reports import DAILY_REPORT_SQL, REPORT_FIRST_DATE
from barflow.session import new_workspace
from barflow.sources.csv_objects import ANY_AGE
from barflow.streaming import daily, watch


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_bytes_per_trigger: int = 4_000_000_000) -> DataFrame:
    """A stored table's files read as a stream (new files of the table arrive as new input).

    The table may be one file or a folder of part files, and files count however old they are.
    """
    schema = tables.load(spark, folder, name).schema
    # Written as a glob, the path may name a file: a stream takes a plain path for a folder.
    path = tables.table_path(folder, name)
    return (spark.readStream.schema(schema)
            .option("recursiveFileLookup", True)
            .option("maxFileAge", ANY_AGE)
            .option("maxBytesPerTrigger", max_bytes_per_trigger)
            .parquet(f"{path[:-1]}[{path[-1]}]"))


def streaming_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report maintained by a stream of bars, read once the input is consumed."""
    work = new_workspace(spark, "stream-report")
    sink = daily.maintain_daily_ohlcv(table_stream(spark, folder, "price_bars"),
                                      f"{work}/days", f"{work}/checkpoint")
    return daily.current_daily_report(spark, sink, REPORT_FIRST_DATE)


STREAMING_DAILY_REPORT_SQL = DAILY_REPORT_SQL


def streaming_arrival_lag_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Objects landed, late objects, worst delay and last landing per key date, from a stream."""
    work = new_workspace(spark, "stream-arrivals")
    sink = daily.maintain_arrival_lag(table_stream(spark, folder, "bar_objects"),
                                      f"{work}/arrivals", f"{work}/checkpoint")
    return sink.table(spark).select("key_date", "objects", "late_objects", "max_delay_minutes",
                                    "last_landed")


STREAMING_ARRIVAL_LAG_BY_DATE_SQL = f"""WITH late AS ({LATE_OBJECTS_SQL})
SELECT substr(o.object_key, 1, 10) AS key_date, count(*) AS objects,
       CAST(count(l.object_key) AS BIGINT) AS late_objects,
       max(l.delay_minutes) AS max_delay_minutes, max(o.last_modified) AS last_landed
FROM bar_objects o LEFT JOIN late l ON o.object_key = l.object_key
GROUP BY 1"""


def streaming_trading_pauses(spark: SparkSession, folder: str) -> DataFrame:
    """Every pause of over an hour within an instrument's trading day, from a stream of bars."""
    sink = watch.maintain_trading_minutes(table_stream(spark, folder, "price_bars"),
                                          new_workspace(spark, "stream-pauses"))
    return watch.trading_pauses(spark, sink)


STREAMING_TRADING_PAUSES_SQL = f"""WITH {sql.complete_bars()}, steps AS (
  SELECT ISIN, "Date", "Time" AS silent_from,
         lead("Time") OVER (PARTITION BY ISIN, "Date" ORDER BY "Time") AS resumed_at
  FROM (SELECT DISTINCT ISIN, "Date", "Time" FROM complete)
)
SELECT *, CAST(datediff('minute', silent_from::TIME, resumed_at::TIME) AS INTEGER) AS minutes
FROM steps WHERE minutes > 60"""


def streaming_data_availability(spark: SparkSession, folder: str) -> DataFrame:
    """When each instrument-day's data was first there and complete, from bars and listing.

    Objects that brought no bars are written apart.
    """
    work = new_workspace(spark, "stream-availability")
    sinks = watch.maintain_availability(table_stream(spark, folder, "price_bars"),
                                        table_stream(spark, folder, "bar_objects"), work)
    watch.silent_objects(spark, *sinks).write.parquet(f"{work}/silent")
    return watch.availability(spark, *sinks)


STREAMING_DATA_AVAILABILITY_SQL = f"""SELECT ISIN, "Date", count(DISTINCT object_key) AS objects,
       min(last_modified) AS first_landed, max(last_modified) AS complete_at,
       count(*) FILTER (object_key IS NULL) AS unlisted_bars
FROM price_bars LEFT JOIN bar_objects ON source_key = object_key
WHERE {sql.COMPLETE_CONDITION} GROUP BY ISIN, "Date\""""
