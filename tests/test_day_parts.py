"""Day prices and latest attributes are found without sorting bars.  The bars are made up."""

from __future__ import annotations

from itertools import product

from barflow.operators import report

BARS = ("ISIN string, Mnemonic string, SecurityDesc string, SecurityType string, Currency string, "
        "SecurityID long, Date string, Time string, StartPrice double, MaxPrice double, "
        "MinPrice double, EndPrice double, TradedVolume long, source_key string")
TIMES = ["09:00", "9:00", "09:00:30", "08:59", "17:35", "17:35\n", "2x:10", "\u0660\u0669:00"]
PRICES = [12.3456, 12.34567, 0.1 + 0.2, 0.0001, -1.5, 3e12, float("inf"), 99_999_999.9999, 7.0]


def _bars(spark, rows):
    return spark.createDataFrame([(isin, f"M{i % 3}", "D", "T", "EUR", 1, "2024-01-02", time, price,
                                   9.0, 8.0, 9.0, 1, f"k{i % 2}")
                                  for i, (isin, time, price) in enumerate(rows)], BARS)


def _first_aggregate(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Aggregate" in line][-1]


def test_open_and_close_follow_text_order_whatever_the_time_and_price(spark):
    days = {f"{i}": pair for i, pair in enumerate(product(product(TIMES, PRICES[:5]),
                                                          product(TIMES[:4], PRICES[4:])))}
    found = report.daily_ohlcv(_bars(spark, [(k, *bar) for k, pair in days.items() for bar in pair]))
    assert "HashAggregate" in _first_aggregate(found)
    assert {r["ISIN"]: (r["opening_price_eur"], r["closing_price_eur"]) for r in found.collect()} == {
        k: (min(pair)[1], max(pair)[1]) for k, pair in days.items()}
