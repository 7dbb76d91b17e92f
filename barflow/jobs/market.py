"""Market jobs: risk per instrument, daily breadth, and the report without redelivered bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import tables
from barflow.jobs import sql
from barflow.jobs.reports import DAILY_OHLCV_SQL, DAILY_REPORT_SQL, REPORT_FIRST_DATE, daily_report
from barflow.operators import market, report
from barflow.operators.dimension import build_history
from barflow.operators.objects import redelivered_copies


def instrument_risk_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Volatility, sensitivity to the market and deepest fall from a peak of every instrument."""
    return market.risk_profile(report.daily_ohlcv(tables.price_bars(spark, folder)))


INSTRUMENT_RISK_PROFILE_SQL = f"""WITH closes AS (
  SELECT ISIN, "Date", closing_price_eur AS c FROM ({DAILY_OHLCV_SQL})
  WHERE isfinite(closing_price_eur) AND closing_price_eur > 0
), moves AS (
  SELECT ISIN, "Date", (c / lag(c) OVER w - 1) * 100 AS r, (1 - c / max(c) OVER w) * 100 AS fall
  FROM closes WINDOW w AS (PARTITION BY ISIN ORDER BY "Date")
), market AS (
  SELECT "Date", avg(r) AS m FROM moves GROUP BY "Date"
)
SELECT ISIN, count(r) AS returns, stddev_samp(r) AS volatility_pct,
       CASE WHEN count(r) >= 2 AND min(m) FILTER (r IS NOT NULL) < max(m) FILTER (r IS NOT NULL)
            THEN covar_samp(r, m) / var_samp(m) FILTER (r IS NOT NULL) END AS market_beta,
       max(fall) AS max_drawdown_pct
FROM moves JOIN market USING ("Date")
GROUP BY ISIN"""


def market_breadth_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many instruments rose and fell each day, and the volume traded, by security type."""
    return market.market_breadth(daily_report(spark, folder),
                                 build_history(tables.price_bars(spark, folder),
                                               attributes=("SecurityType",)))


# A type holds from the day it is first seen until another one is; before the first, the first.
MARKET_BREADTH_REPORT_SQL = f"""WITH seen AS (
  SELECT ISIN, "Date", arg_max(trim(SecurityType, ' '), ("Time", source_key, trim(SecurityType, ' ')))
           FILTER ({sql.text_present('SecurityType')}) AS kind
  FROM price_bars GROUP BY ISIN, "Date"
), kinds AS (
  SELECT ISIN, "Date", coalesce(
      last_value(kind IGNORE NULLS) OVER (PARTITION BY ISIN ORDER BY "Date"),
      first_value(kind IGNORE NULLS) OVER (PARTITION BY ISIN ORDER BY "Date"
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS SecurityType
  FROM seen
)
SELECT "Date", grouping(SecurityType) = 1 AS is_total, SecurityType, count(*) AS instruments,
       count(*) FILTER (change_prev_closing_pct > 0) AS risen,
       count(*) FILTER (change_prev_closing_pct < 0) AS fallen,
       count(*) FILTER (change_prev_closing_pct = 0) AS unchanged,
       CAST(sum(daily_traded_volume) AS BIGINT) AS traded_volume
FROM ({DAILY_REPORT_SQL}) JOIN kinds USING (ISIN, "Date")
GROUP BY GROUPING SETS (("Date", SecurityType), ("Date"))"""


def redelivery_free_report(spark: SparkSession, folder: str) -> DataFrame:
    """The daily report over each object's first delivery, with the volume its copies had added."""
    bars = tables.price_bars(spark, folder)
    copies = redelivered_copies(tables.bar_objects(spark, folder), bars).withColumnRenamed(
        "object_key", "source_key")
    once = report.daily_report(bars.join(copies, "source_key", "left_anti"),
                               cutoff=REPORT_FIRST_DATE)
    added = report.drop_incomplete_rows(bars.join(copies, "source_key", "left_semi")).groupBy(
        "ISIN", "Date").agg(F.sum("TradedVolume").alias("added"))
    return once.join(added, ["ISIN", "Date"], "left").select(
        *once.columns, F.coalesce("added", F.lit(0)).alias("redelivered_volume"))


REDELIVERY_FREE_REPORT_SQL = f"""WITH copies AS (
  SELECT object_key FROM bar_objects WHERE object_key IN (SELECT source_key FROM price_bars)
  QUALIFY row_number() OVER (PARTITION BY etag ORDER BY last_modified, object_key) > 1
)
SELECT once.*, every.daily_traded_volume - once.daily_traded_volume AS redelivered_volume
FROM ({sql.daily_report(
    "(SELECT * FROM price_bars WHERE source_key NOT IN (SELECT object_key FROM copies))")}) once
JOIN ({DAILY_REPORT_SQL}) every USING (ISIN, "Date")"""


def market_relative_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each instrument's price ran ahead of or behind the market fund, day by day."""
    return market.relative_leads(report.drop_incomplete_rows(tables.price_bars(spark, folder)))


MARKET_RELATIVE_REPORT_SQL = f"""WITH {sql.complete_bars()},
bars AS (SELECT * FROM complete WHERE isfinite(StartPrice) AND StartPrice > 0),
fund AS (SELECT ISIN FROM bars GROUP BY ISIN ORDER BY count(*) DESC, ISIN LIMIT 1),
prices AS (
  SELECT "Date" || "Time" AS t, max(StartPrice) AS f FROM bars
  WHERE ISIN IN (FROM fund) GROUP BY 1
), priced AS (
  SELECT ISIN, "Date", "Time", StartPrice AS s, f
  FROM (SELECT *, "Date" || "Time" AS t FROM bars WHERE ISIN NOT IN (FROM fund)) b
  ASOF LEFT JOIN prices p ON b.t >= p.t
), opened AS (
  SELECT *, first_value(s) OVER w AS o, first_value(f) OVER w AS g FROM priced
  WINDOW w AS (PARTITION BY ISIN, "Date" ORDER BY "Time", s)
), leads AS (
  SELECT *, CASE WHEN g IS NOT NULL THEN (s / o - f / g) * 100 END AS lead FROM opened
)
SELECT ISIN, "Date", last(lead ORDER BY "Time", s) AS closing_lead_pct,
       max(lead) AS best_lead_pct, min(lead) AS worst_lead_pct
FROM leads GROUP BY ISIN, "Date\""""


def unusual_activity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each instrument-day's volume and price move against its preceding thirty days."""
    return market.unusual_activity(report.daily_ohlcv(tables.price_bars(spark, folder)))


UNUSUAL_ACTIVITY_REPORT_SQL = f"""WITH days AS ({DAILY_OHLCV_SQL}), closes AS (
  SELECT ISIN, "Date", (closing_price_eur / lag(closing_price_eur) OVER (
      PARTITION BY ISIN ORDER BY "Date") - 1) * 100 AS r
  FROM days WHERE isfinite(closing_price_eur) AND closing_price_eur > 0
), moves AS (
  SELECT ISIN, "Date", "Date"::DATE AS d, daily_traded_volume AS v, r
  FROM days LEFT JOIN closes USING (ISIN, "Date")
)
SELECT m.ISIN, m."Date", count(p.d) AS past_days,
       m.v / nullif(avg(p.v), 0) AS volume_ratio,
       CASE WHEN min(p.r) < max(p.r) THEN m.r / stddev_samp(p.r) END AS move_score
FROM moves m LEFT JOIN moves p ON m.ISIN = p.ISIN AND m.d - p.d BETWEEN 1 AND 30
GROUP BY m.ISIN, m."Date", m.v, m.r"""


def market_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """A daily index of the thirty most traded instruments, with its members chosen by month."""
    return market.market_index(report.daily_ohlcv(tables.price_bars(spark, folder)))


MARKET_INDEX_JOB_SQL = f"""WITH days AS (
  SELECT ISIN, "Date", "Date"[1:7] AS month, closing_price_eur AS c, daily_traded_volume AS v
  FROM ({DAILY_OHLCV_SQL}) WHERE isfinite(closing_price_eur) AND closing_price_eur > 0
), months AS (
  SELECT month, lead(month) OVER (ORDER BY month) AS following FROM (SELECT DISTINCT month FROM days)
), members AS (
  SELECT following AS month, ISIN FROM days JOIN months USING (month) GROUP BY month, following, ISIN
  QUALIFY row_number() OVER (PARTITION BY month ORDER BY sum(c * v) DESC, ISIN) <= 30
), dates AS (
  SELECT "Date", "Date"[1:7] AS month, lag("Date") OVER (ORDER BY "Date") AS before
  FROM (SELECT DISTINCT "Date" FROM days)
), changes AS (
  SELECT t."Date", count(*) AS members, avg((a.c / b.c - 1) * 100) AS index_change_pct
  FROM (SELECT * FROM dates JOIN members USING (month)) t
  ASOF JOIN days a ON t.ISIN = a.ISIN AND t."Date" >= a."Date"
  ASOF JOIN days b ON t.ISIN = b.ISIN AND t.before >= b."Date"
  GROUP BY t."Date"
)
SELECT *, 100 * product(1 + index_change_pct / 100) OVER (ORDER BY "Date") AS index_level
FROM changes"""
