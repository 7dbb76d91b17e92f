"""Report jobs: the daily report and each of its steps, over a dataset's ``price_bars``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import tables
from barflow.config import SourceColumns, TargetColumns
from barflow.jobs import sql
from barflow.operators import report

# First day of the reported span.
REPORT_FIRST_DATE = "2024-10-01"


def daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per instrument and day: rounded open, close, low, high, volume and change of the open."""
    return report.daily_report(tables.price_bars(spark, folder), cutoff=REPORT_FIRST_DATE)


DAILY_REPORT_SQL = sql.daily_report()


def daily_ohlcv(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded open, close, low, high and volume per instrument and day."""
    return report.daily_ohlcv(tables.price_bars(spark, folder))


DAILY_OHLCV_SQL = f"""WITH {sql.complete_bars()},
{sql.DAILY_CTE}
SELECT ISIN, "Date", o AS opening_price_eur, c AS closing_price_eur,
       lo AS minimum_price_eur, hi AS maximum_price_eur, v AS daily_traded_volume
FROM daily"""


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The nine configured source columns of every bar, values untouched."""
    return report.project_columns(tables.price_bars(spark, folder))


PROJECT_COLUMNS_SQL = """SELECT ISIN, Mnemonic, "Date", "Time", StartPrice, EndPrice, MinPrice,
       MaxPrice, TradedVolume
FROM price_bars"""


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Complete bars only, projected to the nine source columns."""
    return report.drop_incomplete_rows(tables.price_bars(spark, folder))


DROP_INCOMPLETE_ROWS_SQL = f"""WITH {sql.complete_bars()}
SELECT * FROM complete"""


def opening_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete bar with its instrument-day's opening price."""
    return report.opening_price(report.drop_incomplete_rows(tables.price_bars(spark, folder)))


OPENING_PRICE_SQL = f"""WITH {sql.complete_bars()}
SELECT ISIN, "Date", "Time", StartPrice,
       first(StartPrice ORDER BY "Time", StartPrice) OVER (PARTITION BY ISIN, "Date")
         AS opening_price_eur
FROM complete"""


def closing_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each complete bar with its instrument-day's closing price (latest StartPrice)."""
    return report.closing_price(report.drop_incomplete_rows(tables.price_bars(spark, folder)))


CLOSING_PRICE_SQL = f"""WITH {sql.complete_bars()}
SELECT ISIN, "Date", "Time", StartPrice,
       last(StartPrice ORDER BY "Time", StartPrice) OVER (PARTITION BY ISIN, "Date")
         AS closing_price_eur
FROM complete"""


def previous_day_price(spark: SparkSession, folder: str) -> DataFrame:
    """Per instrument-day, the open and the open of the instrument's previous day present."""
    return report.previous_day_price(tables.price_bars(spark, folder))


PREVIOUS_DAY_PRICE_SQL = f"""WITH {sql.complete_bars()},
{sql.DAILY_CTE}
SELECT ISIN, "Date", o AS opening_price_eur,
       lag(o) OVER (PARTITION BY ISIN ORDER BY "Date") AS prev_opening_price
FROM daily"""


def percent_change(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded percent change of each day's open against the previous day's open."""
    return report.percent_change_report(tables.price_bars(spark, folder))


PERCENT_CHANGE_SQL = f"""WITH {sql.complete_bars()},
{sql.DAILY_CTE},
lagged AS (SELECT *, lag(o) OVER (PARTITION BY ISIN ORDER BY "Date") AS p FROM daily)
SELECT ISIN, "Date", {sql.pct('o', 'p')} AS change_prev_closing_pct
FROM lagged"""


def round_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The uncut daily report with prices and change rounded to two decimals."""
    return report.round_measures(tables.price_bars(spark, folder))


ROUND_MEASURES_SQL = sql.daily_report(cutoff=None)

# Window of filter_from_date: bars of March 2025, reported from the 10th.
MARCH_FIRST, MARCH_LAST, MARCH_CUTOFF = "2025-03-03", "2025-03-31", "2025-03-10"


def filter_from_date(spark: SparkSession, folder: str) -> DataFrame:
    """A month's report cut at a cutoff, the days before it feeding the first changes."""
    bars = tables.price_bars(spark, folder).where(
        F.col("Date").between(MARCH_FIRST, MARCH_LAST)
    )
    uncut = report.daily_report(bars)
    return report.filter_from_date(uncut, MARCH_CUTOFF)


FILTER_FROM_DATE_SQL = sql.daily_report(
    f"""(SELECT * FROM price_bars WHERE "Date" BETWEEN '{MARCH_FIRST}' AND '{MARCH_LAST}')""",
    cutoff=MARCH_CUTOFF,
)


def ordered_report(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report in ascending (ISIN, Date) order."""
    return report.ordered_report(daily_report(spark, folder))


ORDERED_REPORT_SQL = DAILY_REPORT_SQL + '\nORDER BY ISIN, "Date"'

# Target names of a configuration with lower-case keys.
LOWER_CASE_TARGET = TargetColumns(isin="isin", date="date")


def shape_report_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report under configured target names (lower-case keys)."""
    return report.daily_report(
        tables.price_bars(spark, folder), cutoff=REPORT_FIRST_DATE,
        src=SourceColumns(), tgt=LOWER_CASE_TARGET,
    )


SHAPE_REPORT_COLUMNS_SQL = f"""SELECT ISIN AS isin, "Date" AS date, opening_price_eur,
       closing_price_eur, minimum_price_eur, maximum_price_eur, daily_traded_volume,
       change_prev_closing_pct
FROM ({DAILY_REPORT_SQL})"""

# A day without any bars (a holiday).
HOLIDAY = "2025-12-25"


def empty_input_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report of a day without bars: no rows, the report's eight typed columns."""
    bars = tables.price_bars(spark, folder).where(F.col("Date") == HOLIDAY)
    return report.daily_report(bars, cutoff=REPORT_FIRST_DATE)


EMPTY_INPUT_REPORT_SQL = sql.daily_report(
    f"""(SELECT * FROM price_bars WHERE "Date" = '{HOLIDAY}')"""
)


def report_close_basis(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report with the change against the previous day's close."""
    return report.daily_report(tables.price_bars(spark, folder), cutoff=REPORT_FIRST_DATE,
                               change_basis="close")


REPORT_CLOSE_BASIS_SQL = sql.daily_report(basis="c")
