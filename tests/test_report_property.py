"""The daily report on generated bars against a plain Python statement of its rules.

Bars are generated for the test: several instruments, minute ties, zero prices,
missing tokens, NaN and null cells, repeated rows and gaps between days.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from barflow.functions.missing import MISSING_TOKENS
from barflow.operators import report
from tests.test_report_cases import SCHEMA

price = st.one_of(st.sampled_from([0.0, 1.0, 1.015, 2.675, 0.125]),
                  st.floats(min_value=-5, max_value=500, allow_nan=False).map(lambda x: round(x, 4)),
                  st.just(float("nan")), st.none())
text = st.one_of(st.sampled_from(["a", "b", " NA", "x y"]), st.sampled_from(["NA", "", "null"]), st.none())
bar = st.tuples(
    st.sampled_from(["I1", "I2", "I3"]), text,
    st.sampled_from(["2024-01-02", "2024-01-03", "2024-01-05", "2024-01-09"]),
    st.sampled_from(["09:00", "09:01", "10:30", "17:29"]),
    price, price, price, price, st.one_of(st.integers(0, 10_000), st.none()),
)


def complete(row) -> bool:
    texts, prices, volume = row[:4], row[4:8], row[8]
    if any(t is None or t in MISSING_TOKENS for t in texts):
        return False
    if any(p is None or math.isnan(p) for p in prices):
        return False
    return volume is not None


def r2(x):
    if x is None or math.isinf(x):
        return x
    v = float(np.rint(x * 100.0) / 100.0)
    return 0.0 if v == 0 else v


def change(o, p):
    if p is None:
        return None
    if p == 0:
        return math.inf if o > 0 else (-math.inf if o < 0 else None)
    return ((o - p) / p) * 100.0


def expected(rows, cutoff):
    days = defaultdict(list)
    for row in rows:
        if complete(row):
            days[(row[0], row[2])].append(row)
    out, previous = [], {}
    for (isin, date) in sorted(days):
        bars = days[(isin, date)]
        ordered = sorted(bars, key=lambda b: (b[3], b[4]))
        o, c = ordered[0][4], ordered[-1][4]
        p = previous.get(isin)
        previous[isin] = o
        if date >= cutoff:
            out.append((isin, date, r2(o), r2(c), r2(min(b[6] for b in bars)),
                        r2(max(b[7] for b in bars)), sum(b[8] for b in bars), r2(change(o, p))))
    return sorted(out)


@settings(max_examples=8, deadline=None)
@given(st.lists(bar, min_size=0, max_size=40).flatmap(
    lambda rows: st.just(rows + rows[: len(rows) // 4])))
def test_report_matches_the_rules(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in report.daily_report(df, cutoff="2024-01-03").collect())
    assert got == expected(rows, "2024-01-03")
