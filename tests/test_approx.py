"""Approximate statistics checked against exact brute force within their stated error."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from barflow import tables
from barflow.jobs import analytics, reports
from barflow.operators.report import drop_incomplete_rows
from barflow.operators.quality import completeness


def test_distinct_instruments_within_five_percent(spark, medium):
    exact = defaultdict(set)
    for r in drop_incomplete_rows(tables.price_bars(spark, medium)).select("Date", "ISIN").collect():
        exact[r[0]].add(r[1])
    got = {r[0]: r[1] for r in analytics.approx_distinct_instruments_by_date(spark, medium).collect()}
    assert set(got) == set(exact)
    for day, isins in exact.items():
        assert abs(got[day] - len(isins)) <= 0.05 * len(isins)


def _rank_ok(values, reported, q, slack):
    values = sorted(values)
    n = len(values)
    exact = values[max(0, math.ceil(q * n) - 1)]
    lo = sum(1 for v in values if v < reported) + 1
    hi = sum(1 for v in values if v <= reported)
    exact_lo = sum(1 for v in values if v < exact) + 1
    exact_hi = sum(1 for v in values if v <= exact)
    return reported in values and lo - slack <= exact_hi and exact_lo <= hi + slack


def test_volume_quantiles_within_one_percent_of_rank(spark, medium):
    bars = tables.price_bars(spark, medium)
    vols = defaultdict(list)
    for r in bars.where(completeness(bars)).select("SecurityType", "TradedVolume").collect():
        vols[r[0]].append(r[1])
    for r in analytics.approx_volume_quantiles(spark, medium).collect():
        values = vols[r["SecurityType"]]
        assert r["bars"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, r[col], q, 0.01 * len(values))


def test_heavy_instruments_meet_the_share_bounds(spark, medium):
    counts = Counter(r[0] for r in tables.price_bars(spark, medium).select("ISIN").collect())
    n = sum(counts.values())
    got = {r[0]: r[1] for r in analytics.approx_heavy_instruments(spark, medium).collect()}
    for isin, c in counts.items():
        if c >= 0.02 * n:
            assert isin in got
        if c < 0.018 * n:
            assert isin not in got
    for isin, est in got.items():
        assert abs(est - counts[isin]) <= 0.001 * n


def test_change_percentiles_within_rank_slack(spark, medium):
    changes = defaultdict(list)
    for r in reports.daily_report(spark, medium).select("Date", "change_prev_closing_pct").collect():
        if r[1] is not None and not math.isinf(r[1]):
            changes[r[0]].append(r[1])
    got = analytics.approx_daily_change_percentiles(spark, medium).collect()
    assert {r["Date"] for r in got} == set(changes)
    for r in got:
        values = changes[r["Date"]]
        assert r["n"] == len(values)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert _rank_ok(values, r[col], q, math.ceil(0.01 * len(values)))


def test_spans_of_months_from_daily_summaries(spark, medium):
    bars = drop_incomplete_rows(tables.price_bars(spark, medium)).select(
        "ISIN", "Date", "TradedVolume").collect()
    months = sorted({r["Date"][:7] for r in bars})
    got = {(r["first_month"], r["last_month"]): r
           for r in analytics.span_activity_summary(spark, medium).collect()}
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for (first, last), r in got.items():
        held = [b for b in bars if first <= b["Date"][:7] <= last]
        exact = len({b["ISIN"] for b in held})
        assert r["bars"] == len(held) and abs(r["instruments"] - exact) <= 0.05 * exact
        values = [b["TradedVolume"] for b in held]
        assert _rank_ok(values, r["p50"], 0.5, 0.01 * len(values))
        assert _rank_ok(values, r["p99"], 0.99, 0.01 * len(values))
