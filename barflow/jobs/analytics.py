"""Analytics jobs: other periods, rankings, coverage, calendar and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barflow import tables
from barflow.jobs import sql
from barflow.jobs.reports import DAILY_REPORT_SQL, daily_report
from barflow.operators import analytics, summaries
from barflow.operators.report import drop_incomplete_rows
from barflow.session import new_workspace

# Span of the market calendar.
SPAN_FIRST, SPAN_LAST = "2024-10-01", "2025-09-30"


def hourly_ohlcv(spark: SparkSession, folder: str) -> DataFrame:
    """Open, close, low, high, volume and bars per instrument, day and hour."""
    return analytics.hourly_ohlcv(tables.price_bars(spark, folder))


HOURLY_OHLCV_SQL = f"""WITH {sql.complete_bars()}
SELECT ISIN, "Date", substr("Time", 1, 2) AS hour,
       first(StartPrice ORDER BY "Time", StartPrice) AS opening_price_eur,
       last(StartPrice ORDER BY "Time", StartPrice) AS closing_price_eur,
       min(MinPrice) AS minimum_price_eur, max(MaxPrice) AS maximum_price_eur,
       CAST(sum(TradedVolume) AS BIGINT) AS traded_volume, count(*) AS bars
FROM complete
GROUP BY ISIN, "Date", substr("Time", 1, 2)"""


def _period_sql(period_expr: str, period_name: str, volume: str, change: str) -> str:
    return f"""WITH {sql.complete_bars()},
periods AS (
  SELECT ISIN, {period_expr} AS {period_name},
         first(StartPrice ORDER BY "Date", "Time", StartPrice) AS o,
         last(StartPrice ORDER BY "Date", "Time", StartPrice) AS c,
         min(MinPrice) AS lo, max(MaxPrice) AS hi,
         CAST(sum(TradedVolume) AS BIGINT) AS v, count(DISTINCT "Date") AS d
  FROM complete
  GROUP BY ISIN, {period_expr}
), lagged AS (
  SELECT *, lag(o) OVER (PARTITION BY ISIN ORDER BY {period_name}) AS p FROM periods
)
SELECT ISIN, {period_name}, {sql.r2('o')} AS opening_price_eur, {sql.r2('c')} AS closing_price_eur,
       {sql.r2('lo')} AS minimum_price_eur, {sql.r2('hi')} AS maximum_price_eur,
       v AS {volume}, d AS trading_days, {sql.r2(sql.pct('o', 'p'))} AS {change}
FROM lagged"""


def weekly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly report per instrument, with the change against the previous week's open."""
    return analytics.weekly_report(tables.price_bars(spark, folder))


WEEKLY_REPORT_SQL = _period_sql("CAST(date_trunc('week', CAST(\"Date\" AS DATE)) AS DATE)",
                                "week_start", "weekly_traded_volume", "change_prev_week_pct")


def monthly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly report per instrument, with the change against the previous month's open."""
    return analytics.monthly_report(tables.price_bars(spark, folder))


MONTHLY_REPORT_SQL = _period_sql('substr("Date", 1, 7)', "month", "monthly_traded_volume",
                                 "change_prev_month_pct")


def daily_top_movers(spark: SparkSession, folder: str) -> DataFrame:
    """The five biggest gainers and losers of each day."""
    return analytics.daily_top_movers(daily_report(spark, folder))


DAILY_TOP_MOVERS_SQL = f"""WITH r AS ({DAILY_REPORT_SQL}),
f AS (SELECT * FROM r WHERE change_prev_closing_pct IS NOT NULL
      AND NOT isinf(change_prev_closing_pct)),
ranked AS (
  SELECT "Date", 'gainer' AS side,
         CAST(row_number() OVER (PARTITION BY "Date" ORDER BY change_prev_closing_pct DESC, ISIN)
              AS INTEGER) AS rank, ISIN, change_prev_closing_pct FROM f
  UNION ALL
  SELECT "Date", 'loser' AS side,
         CAST(row_number() OVER (PARTITION BY "Date" ORDER BY change_prev_closing_pct ASC, ISIN)
              AS INTEGER) AS rank, ISIN, change_prev_closing_pct FROM f
)
SELECT * FROM ranked WHERE rank <= 5"""


def most_traded_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty instruments with the largest traded volume over the span."""
    return analytics.most_traded_instruments(daily_report(spark, folder))


MOST_TRADED_INSTRUMENTS_SQL = f"""WITH r AS ({DAILY_REPORT_SQL}),
t AS (SELECT ISIN, CAST(sum(daily_traded_volume) AS BIGINT) AS total_volume,
             count(*) AS trading_days FROM r GROUP BY ISIN)
SELECT CAST(row_number() OVER (ORDER BY total_volume DESC, ISIN) AS INTEGER) AS rank,
       ISIN, total_volume, trading_days
FROM t
QUALIFY rank <= 20"""


def instrument_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How completely each instrument trades: first and last day, days, bars, longest pause."""
    return analytics.instrument_coverage(tables.price_bars(spark, folder))


INSTRUMENT_COVERAGE_SQL = f"""WITH {sql.complete_bars()},
days AS (SELECT ISIN, "Date", count(*) AS n FROM complete GROUP BY ISIN, "Date"),
gaps AS (
  SELECT *, CAST("Date" AS DATE) - CAST(lag("Date") OVER (PARTITION BY ISIN ORDER BY "Date") AS DATE)
         AS gap
  FROM days
)
SELECT ISIN, min("Date") AS first_date, max("Date") AS last_date, count(*) AS trading_days,
       CAST(sum(n) AS BIGINT) AS bars, CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days
FROM gaps
GROUP BY ISIN"""


def market_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The weekdays of the span with their bars, instruments and a trading flag."""
    return analytics.market_calendar(tables.price_bars(spark, folder), SPAN_FIRST, SPAN_LAST)


MARKET_CALENDAR_SQL = f"""WITH {sql.complete_bars()},
spine AS (
  SELECT strftime(d, '%Y-%m-%d') AS "Date"
  FROM generate_series(DATE '{SPAN_FIRST}', DATE '{SPAN_LAST}', INTERVAL 1 DAY) t(d)
  WHERE dayofweek(d) NOT IN (0, 6)
),
b AS (SELECT "Date", count(*) AS n FROM price_bars GROUP BY "Date"),
i AS (SELECT "Date", count(DISTINCT ISIN) AS k FROM complete GROUP BY "Date")
SELECT s."Date", CAST(coalesce(b.n, 0) AS BIGINT) AS bars,
       CAST(coalesce(i.k, 0) AS BIGINT) AS instruments, coalesce(b.n, 0) > 0 AS is_trading_day
FROM spine s LEFT JOIN b ON s."Date" = b."Date" LEFT JOIN i ON s."Date" = i."Date\""""


def approx_distinct_instruments_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct instruments trading each day."""
    return analytics.approx_distinct_instruments_by_date(tables.price_bars(spark, folder))


def approx_volume_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of bar volume per security type."""
    return analytics.approx_volume_quantiles(tables.price_bars(spark, folder))


def approx_heavy_instruments(spark: SparkSession, folder: str) -> DataFrame:
    """Instruments carrying at least 2% of all bars, with their bar counts."""
    return analytics.heavy_instruments(tables.price_bars(spark, folder), share=0.02)


def approx_daily_change_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each day's reported changes."""
    return analytics.approx_daily_change_percentiles(daily_report(spark, folder))


def span_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Bars, instruments and volumes of every span of months, from stored daily summaries."""
    path = f"{new_workspace(spark, 'summaries')}/days"
    summaries.day_summaries(drop_incomplete_rows(tables.price_bars(spark, folder))).write.parquet(path)
    return summaries.month_spans(spark.read.parquet(path))
