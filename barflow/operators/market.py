"""Figures about the market as a whole and each instrument's place in it.

All of them start from instrument-days, so their windows and joins never hold raw bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.session import checkpoint_dir


def risk_profile(days: DataFrame) -> DataFrame:
    """Per instrument: number of returns, volatility, market beta and deepest fall from a peak.

    ``days`` holds ``ISIN``, ``Date`` and ``closing_price_eur``; closes that aren't finite and
    above 0 are left out.  A return is the percent change since the instrument's previous
    close, and the market's return on a day the mean of all returns on it.  Volatility and beta
    are null with fewer than two returns, beta also where the market returns don't vary.
    """
    close = F.col("closing_price_eur")
    by_day = Window.partitionBy("ISIN").orderBy("Date")
    closes = days.where((close > 0) & ~F.isnan(close) & (close < float("inf"))).select(
        "ISIN", "Date", ((close / F.lag(close).over(by_day) - 1) * 100).alias("change"),
        ((1 - close / F.max(close).over(by_day)) * 100).alias("fall"))
    market = closes.groupBy("Date").agg(F.avg("change").alias("market"))
    moved = F.when(F.col("change").isNotNull(), F.col("market"))
    varied = (F.count("change") >= 2) & (F.min(moved) < F.max(moved))
    return closes.join(market, "Date").groupBy("ISIN").agg(
        F.count("change").alias("returns"),
        F.when(F.count("change") >= 2, F.stddev_samp("change")).alias("volatility_pct"),
        F.when(varied, F.covar_samp("change", moved) / F.nullif(F.var_samp(moved), F.lit(0.0)))
        .alias("market_beta"),
        F.max("fall").alias("max_drawdown_pct"))


def market_breadth(report: DataFrame, history: DataFrame) -> DataFrame:
    """Per day and security type, and per day in total: instruments that rose and fell, and volume.

    ``history`` is a versioned attribute history; each report row takes the type valid on its
    day.  An unknown type forms a group of its own.  ``is_total`` tells a day's total, whose
    type is null too, from that group.
    """
    versions = history.select("ISIN", "SecurityType", "valid_from", "valid_to")
    typed = report.join(versions, (report["ISIN"] == versions["ISIN"])
                        & (report["Date"] >= versions["valid_from"])
                        & (versions["valid_to"].isNull() | (report["Date"] < versions["valid_to"])),
                        "left").select(report["Date"], "SecurityType", "daily_traded_volume",
                                       F.col("change_prev_closing_pct").alias("change"))
    date, kind = F.col("Date"), F.col("SecurityType")
    return typed.groupingSets([[date, kind], [date]], date, kind).agg(
        (F.grouping("SecurityType") == 1).alias("is_total"),
        F.count("*").alias("instruments"),
        F.count_if(F.col("change") > 0).alias("risen"),
        F.count_if(F.col("change") < 0).alias("fallen"),
        F.count_if(F.col("change") == 0).alias("unchanged"),
        F.sum("daily_traded_volume").alias("traded_volume"),
    ).select("Date", "is_total", "SecurityType", "instruments", "risen", "fallen", "unchanged",
             "traded_volume")


def _positive(price: Column) -> Column:
    return (price > 0) & ~F.isnan(price) & (price < float("inf"))


def carried_price(prices: DataFrame, times: DataFrame) -> DataFrame:
    """``(Date, Time, price)`` for all ``times``: the latest price of ``prices`` up to then.

    ``prices`` holds one row per ``(Date, Time)``.  Prices and times are merged in order, day by
    day, and a day that begins without a price takes the last one of the days before.  So the
    search is a window over minutes and one over days, not a join on a range.
    """
    both = prices.select("Date", "Time", "price").join(times.select("Date", "Time").distinct(),
                                                       ["Date", "Time"], "full")
    by_time = Window.partitionBy("Date").orderBy("Time")
    held = both.withColumn("price", F.last("price", ignorenulls=True).over(by_time))
    # One row per day.
    closed = prices.groupBy("Date").agg(F.max_by("price", "Time").alias("closed"))
    carried = both.select("Date").distinct().join(closed, "Date", "left").select(
        "Date", F.last("closed", ignorenulls=True).over(Window.orderBy("Date").rowsBetween(
            Window.unboundedPreceding, -1)).alias("carried"))
    return held.join(carried, "Date").select("Date", "Time", F.coalesce("price", "carried").alias(
        "price"))


def relative_leads(bars: DataFrame) -> DataFrame:
    """Per instrument and day, how far its price ran ahead of the market fund since its opening.

    ``bars`` are complete bars; those without a finite StartPrice above 0 are left out.  The fund
    is the instrument with most bars.  Figures are percentage points, null before the fund's
    first price.  Bars shrink to minutes before the fund's price joins them, and the fund's
    prices to one row per minute of the calendar.
    """
    bars = bars.where(_positive(F.col("StartPrice"))).select("ISIN", "Date", "Time", "StartPrice")
    minutes = bars.groupBy("ISIN", "Date", "Time").agg(
        F.min("StartPrice").alias("low"), F.max("StartPrice").alias("high"),
        F.count("*").alias("bars"))
    checkpoint_dir(bars.sparkSession)
    minutes = minutes.checkpoint()
    fund = minutes.groupBy("ISIN").agg(F.sum("bars").alias("bars")).orderBy(
        F.desc("bars"), "ISIN").select("ISIN").first()
    name = F.lit(fund["ISIN"] if fund else "")
    prices = minutes.where(F.col("ISIN") == name).withColumnRenamed("high", "price")
    others = minutes.where(F.col("ISIN") != name)
    priced = others.join(carried_price(prices, others), ["Date", "Time"])
    # At most one entry per minute of the day.
    days = priced.groupBy("ISIN", "Date").agg(F.array_sort(F.collect_list(
        F.struct("Time", "low", "high", F.col("price").alias("fund")))).alias("day"))
    opened, closed = F.col("day")[0], F.element_at("day", -1)

    def lead(minute: Column, price: str) -> Column:
        return (minute[price] / opened["low"] - minute["fund"] / opened["fund"]) * 100

    return days.select(
        "ISIN", "Date", lead(closed, "high").alias("closing_lead_pct"),
        F.when(opened["fund"].isNotNull(), F.array_max(F.transform(
            "day", lambda m: lead(m, "high")))).alias("best_lead_pct"),
        F.when(opened["fund"].isNotNull(), F.array_min(F.transform(
            "day", lambda m: lead(m, "low")))).alias("worst_lead_pct"))


def unusual_activity(days: DataFrame, past_days: int = 30) -> DataFrame:
    """Each instrument-day's volume and price move against the calendar days before it.

    ``days`` holds ``ISIN, Date, closing_price_eur, daily_traded_volume``.  The past of a day are
    the instrument's rows of the ``past_days`` days before it, without the day itself; gaps in
    trading are no zeros.  ``volume_ratio`` is the volume over the past's mean, ``move_score``
    the return over the standard deviation of past returns; null where these don't exist or are 0.
    """
    by_day = Window.partitionBy("ISIN").orderBy("day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    past = by_day.rangeBetween(-past_days, -1)
    close = F.when(_positive(F.col("closing_price_eur")), F.col("closing_price_eur"))
    moves = days.select(
        "ISIN", "Date", F.unix_date(F.to_date("Date")).alias("day"),
        F.col("daily_traded_volume").alias("volume"), close.alias("close")).withColumn(
        "move", (F.col("close") / F.last("close", ignorenulls=True).over(earlier) - 1) * 100)
    usual = F.avg("volume").over(past)
    varied = F.min("move").over(past) < F.max("move").over(past)
    return moves.select(
        "ISIN", "Date", F.count("*").over(past).alias("past_days"),
        F.when(usual != 0, F.col("volume") / usual).alias("volume_ratio"),
        F.when(varied, F.col("move") / F.stddev_samp("move").over(past)).alias("move_score"))


def market_index(days: DataFrame, size: int = 30) -> DataFrame:
    """A daily index of the ``size`` instruments with the greatest turnover, chosen by month.

    ``days`` holds ``ISIN, Date, closing_price_eur, daily_traded_volume``; closes that aren't
    finite and above 0 are left out.  A month's members are those of the latest month before it
    with the most turnover (ties: lesser ISIN).  The index is the chained plain mean of their
    changes, from 100 on the first month's last day; a member without trades keeps its price.
    """
    days = days.where(_positive(F.col("closing_price_eur"))).select(
        "ISIN", "Date", F.left("Date", F.lit(7)).alias("month"),
        F.col("closing_price_eur").alias("close"), "daily_traded_volume")
    checkpoint_dir(days.sparkSession)
    days = days.checkpoint()
    months = days.select("month").distinct().select(  # a row per month
        "month", F.lead("month").over(Window.orderBy("month")).alias("next"))
    turnover = days.groupBy("month", "ISIN").agg(F.sum(
        F.col("close") * F.col("daily_traded_volume")).alias("turnover"))
    members = turnover.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(
        F.desc("turnover"), "ISIN"))).where(F.col("rank") <= size).join(months, "month").select(
        "ISIN", F.col("next").alias("month")).where("month is not null")
    in_order = Window.orderBy("Date")  # a row per day
    dates = days.select("Date", "month").distinct().withColumn("before", F.lag("Date").over(in_order))
    # Members need a price on every day of their month and on the one before it.
    wanted = members.join(dates, "month").select(
        "ISIN", F.explode(F.array("Date", "before")).alias("Date")).distinct().withColumn(
        "wanted", F.lit(True))
    by_day = Window.partitionBy("ISIN").orderBy("Date")
    priced = wanted.join(days.join(members.select("ISIN").distinct(), "ISIN", "left_semi").select(
        "ISIN", "Date", "close"), ["ISIN", "Date"], "full").withColumn(
        "price", F.last("close", ignorenulls=True).over(by_day)).where("wanted").select(
        "ISIN", "Date", F.left("Date", F.lit(7)).alias("month"),
        ((F.col("price") / F.lag("price").over(by_day) - 1) * 100).alias("change"))
    changes = priced.join(members, ["ISIN", "month"]).groupBy("Date").agg(
        F.count("*").alias("members"), F.avg("change").alias("index_change_pct"))
    growth = 1 + F.col("index_change_pct") / 100
    return changes.withColumn("growth", F.when(
        F.lag("Date").over(in_order).isNull(), 100 * growth).otherwise(growth)).select(
        "Date", "members", "index_change_pct", F.product("growth").over(in_order).alias(
            "index_level"))
