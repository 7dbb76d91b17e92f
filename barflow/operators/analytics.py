"""Reports over other periods, rankings, coverage and approximate statistics.

Period reports reuse the day aggregate: bars shrink to instrument-days on the
map side, and weeks or months are then built from those small day rows, with
the order of a day's first and last bar carried along so that open and close
stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.config import SourceColumns
from barflow.functions.numeric import percent_change, round2
from barflow.operators.report import DEFAULT_SOURCE, completeness, drop_incomplete_rows
from barflow.plans.calendar import weekdays


def hourly_ohlcv(bars: DataFrame, src: SourceColumns = DEFAULT_SOURCE) -> DataFrame:
    """Unrounded open, close, low, high, volume and bar count per instrument, day and hour."""
    complete = drop_incomplete_rows(bars, src)
    order = F.struct(F.col(src.time), F.col(src.start_price))
    return complete.groupBy(
        src.isin, src.date, F.substring(F.col(src.time), 1, 2).alias("hour")
    ).agg(
        F.min(order)[src.start_price].alias("opening_price_eur"),
        F.max(order)[src.start_price].alias("closing_price_eur"),
        F.min(src.min_price).alias("minimum_price_eur"),
        F.max(src.max_price).alias("maximum_price_eur"),
        F.sum(src.traded_volume).cast("bigint").alias("traded_volume"),
        F.count(F.lit(1)).alias("bars"),
    )


def _day_rows(bars: DataFrame, src: SourceColumns) -> DataFrame:
    complete = drop_incomplete_rows(bars, src)
    order = F.struct(F.col(src.time), F.col(src.start_price))
    return complete.groupBy(src.isin, src.date).agg(
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
        F.min(src.min_price).alias("_low"),
        F.max(src.max_price).alias("_high"),
        F.sum(src.traded_volume).alias("_volume"),
        F.count(F.lit(1)).alias("_bars"),
    )


def period_report(bars: DataFrame, period: Column, period_name: str, volume_name: str,
                  change_name: str, src: SourceColumns = DEFAULT_SOURCE) -> DataFrame:
    """Rounded open, close, low, high, volume, trading days and change per instrument and period.

    Open and close are the StartPrice of the least and greatest (Date, Time,
    StartPrice); the change compares the open with the unrounded open of the
    instrument's latest earlier period present.
    """
    days = _day_rows(bars, src)
    first = F.struct(F.col(src.date), F.col("_first")[src.time], F.col("_first")[src.start_price])
    last = F.struct(F.col(src.date), F.col("_last")[src.time], F.col("_last")[src.start_price])
    periods = days.groupBy(src.isin, period.alias(period_name)).agg(
        F.min(first).alias("_o"),
        F.max(last).alias("_c"),
        F.min("_low").alias("_lo"),
        F.max("_high").alias("_hi"),
        F.sum("_volume").cast("bigint").alias(volume_name),
        F.count(F.lit(1)).alias("trading_days"),
    )
    periods = periods.withColumn("_open", F.col("_o")[src.start_price]).withColumn(
        "_close", F.col("_c")[src.start_price]
    )
    w = Window.partitionBy(src.isin).orderBy(period_name)
    periods = periods.withColumn("_prev", F.lag("_open").over(w))
    return periods.select(
        src.isin,
        period_name,
        round2("_open").alias("opening_price_eur"),
        round2("_close").alias("closing_price_eur"),
        round2("_lo").alias("minimum_price_eur"),
        round2("_hi").alias("maximum_price_eur"),
        volume_name,
        "trading_days",
        round2(percent_change(F.col("_open"), F.col("_prev"))).alias(change_name),
    )


def weekly_report(bars: DataFrame, src: SourceColumns = DEFAULT_SOURCE) -> DataFrame:
    """Period report per ISO week, keyed by the week's Monday."""
    week_start = F.date_trunc("week", F.to_date(F.col(src.date), "yyyy-MM-dd")).cast("date")
    return period_report(bars, week_start, "week_start", "weekly_traded_volume",
                         "change_prev_week_pct", src)


def monthly_report(bars: DataFrame, src: SourceColumns = DEFAULT_SOURCE) -> DataFrame:
    """Period report per calendar month, keyed by ``YYYY-MM``."""
    month = F.substring(F.col(src.date), 1, 7)
    return period_report(bars, month, "month", "monthly_traded_volume",
                         "change_prev_month_pct", src)


def daily_top_movers(report: DataFrame, top: int = 5, change_col: str = "change_prev_closing_pct",
                     date_col: str = "Date", isin_col: str = "ISIN") -> DataFrame:
    """The ``top`` biggest gainers and losers per day by reported change.

    Rows with a null or infinite change take no part; ties go to the lower ISIN.
    Each side has a ranking of its own, so that Spark keeps only the leading rows of
    each day before the window's shuffle.
    """
    finite = report.where(
        F.col(change_col).isNotNull()
        & (F.abs(F.col(change_col)) != F.lit(float("inf")))
    ).select(date_col, isin_col, change_col)

    def leaders(side: str, order) -> DataFrame:
        by_day = Window.partitionBy(date_col).orderBy(order, F.col(isin_col).asc())
        return finite.withColumn("rank", F.row_number().over(by_day)).where(
            F.col("rank") <= top).select(date_col, F.lit(side).alias("side"), "rank", isin_col,
                                         change_col)

    return leaders("gainer", F.col(change_col).desc()).union(
        leaders("loser", F.col(change_col).asc()))


def most_traded_instruments(report: DataFrame, top: int = 20, isin_col: str = "ISIN",
                            volume_col: str = "daily_traded_volume") -> DataFrame:
    """The ``top`` instruments by total traded volume, ties to the lower ISIN."""
    totals = report.groupBy(isin_col).agg(
        F.sum(volume_col).cast("bigint").alias("total_volume"),
        F.count(F.lit(1)).alias("trading_days"),
    )
    leaders = totals.orderBy(F.col("total_volume").desc(), F.col(isin_col).asc()).limit(top)
    w = Window.orderBy(F.col("total_volume").desc(), F.col(isin_col).asc())
    return leaders.select(F.row_number().over(w).alias("rank"), isin_col, "total_volume",
                          "trading_days")


def instrument_coverage(bars: DataFrame, src: SourceColumns = DEFAULT_SOURCE) -> DataFrame:
    """Per instrument: first and last day, days traded, bars and longest pause in days."""
    complete = drop_incomplete_rows(bars, src)
    days = complete.groupBy(src.isin, src.date).agg(F.count(F.lit(1)).alias("_bars"))
    w = Window.partitionBy(src.isin).orderBy(src.date)
    day = F.to_date(F.col(src.date), "yyyy-MM-dd")
    days = days.withColumn("_gap", F.datediff(day, F.lag(day).over(w)))
    return days.groupBy(src.isin).agg(
        F.min(src.date).alias("first_date"),
        F.max(src.date).alias("last_date"),
        F.count(F.lit(1)).alias("trading_days"),
        F.sum("_bars").cast("bigint").alias("bars"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
    )


def market_calendar(bars: DataFrame, first: str, last: str,
                    src: SourceColumns = DEFAULT_SOURCE) -> DataFrame:
    """Every weekday of [first, last]: bars that day, instruments with a complete bar, trading flag."""
    spine = weekdays(first, last, bars.sparkSession).select(
        F.date_format("_d", "yyyy-MM-dd").alias("Date"))
    per_instrument = bars.groupBy(F.col(src.date).alias("Date"), src.isin).agg(
        F.count(F.lit(1)).alias("_bars"),
        F.max(completeness(bars, src).cast("int")).alias("_complete"),
    )
    per_day = per_instrument.groupBy("Date").agg(
        F.sum("_bars").cast("bigint").alias("bars"),
        F.sum("_complete").cast("bigint").alias("instruments"),
    )
    joined = spine.join(per_day, "Date", "left")
    bars_col = F.coalesce(F.col("bars"), F.lit(0)).cast("bigint")
    return joined.select(
        "Date",
        bars_col.alias("bars"),
        F.coalesce(F.col("instruments"), F.lit(0)).cast("bigint").alias("instruments"),
        (bars_col > 0).alias("is_trading_day"),
    )


def approx_distinct_instruments_by_date(bars: DataFrame, rsd: float = 0.01,
                                        src: SourceColumns = DEFAULT_SOURCE) -> DataFrame:
    """Estimated distinct instruments with a complete bar, per day (HyperLogLog++)."""
    complete = drop_incomplete_rows(bars, src)
    return complete.groupBy(src.date).agg(
        F.approx_count_distinct(src.isin, rsd=rsd).cast("bigint").alias("instruments")
    )


def approx_volume_quantiles(bars: DataFrame, accuracy: int = 10000,
                            src: SourceColumns = DEFAULT_SOURCE,
                            type_col: str = "SecurityType") -> DataFrame:
    """Exact bar count and approximate 50th, 90th and 99th volume percentiles per security type."""
    complete = bars.where(completeness(bars, src))
    q = F.percentile_approx(src.traded_volume, [0.5, 0.9, 0.99], accuracy)
    grouped = complete.groupBy(type_col).agg(F.count(F.lit(1)).alias("bars"), q.alias("_q"))
    return grouped.select(
        type_col, "bars",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def heavy_instruments(bars: DataFrame, share: float = 0.02, isin_col: str = "ISIN") -> DataFrame:
    """Instruments holding at least ``share`` of all bars, with their bar counts.

    Counting per instrument is a hash aggregate with map-side combine, so even
    a key holding a third of the rows costs one small partial row per task.
    The total is a single number brought to the driver.
    """
    counts = bars.groupBy(isin_col).agg(F.count(F.lit(1)).alias("estimated_bars"))
    total = bars.count()
    return counts.where(F.col("estimated_bars") >= F.lit(share * total))


def approx_daily_change_percentiles(report: DataFrame, accuracy: int = 10000,
                                    change_col: str = "change_prev_closing_pct",
                                    date_col: str = "Date") -> DataFrame:
    """Per day, the count and approximate 10th, 50th and 90th percentiles of finite changes."""
    finite = report.where(
        F.col(change_col).isNotNull() & (F.abs(F.col(change_col)) != F.lit(float("inf")))
    )
    q = F.percentile_approx(change_col, [0.1, 0.5, 0.9], accuracy)
    grouped = finite.groupBy(date_col).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return grouped.select(
        date_col, "n",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )
