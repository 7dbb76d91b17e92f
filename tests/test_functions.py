"""Column functions against plain NumPy/Python versions on generated values."""

from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from barflow.functions.missing import MISSING_TOKENS, is_missing
from barflow.functions.numeric import percent_change, round2
from pyspark.sql import types as T

finite = st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False)


def expected_round(x):
    if x is None or math.isinf(x):
        return x
    r = float(np.rint(x * 100.0) / 100.0)
    return 0.0 if r == 0 else r


def expected_change(cur, prev):
    if prev is None or cur is None:
        return None
    if prev == 0:
        return math.inf if cur > 0 else (-math.inf if cur < 0 else None)
    return ((cur - prev) / prev) * 100.0


@settings(max_examples=5, deadline=None)
@given(st.lists(finite, min_size=1, max_size=200))
def test_round2_matches_numpy(spark, values):
    values = values + [0.125, 0.575, 1.015, -0.004, math.inf, -math.inf]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    got = [r[0] for r in df.select(round2("x")).collect()]
    assert got == [expected_round(v) for v in values] + [None]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(finite, st.one_of(st.just(0.0), finite)), min_size=1, max_size=200))
def test_percent_change_matches_python(spark, pairs):
    pairs = pairs + [(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (0.0, -0.0), (1.0, None)]
    df = spark.createDataFrame(pairs, "cur double, prev double")
    got = [r[0] for r in df.select(percent_change("cur", "prev")).collect()]
    assert got == [expected_change(c, p) for c, p in pairs]


def test_missing_tokens_are_exact(spark):
    values = list(MISSING_TOKENS) + [" NA", "NA ", "na", "value", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(is_missing("s", T.StringType())).collect()]
    assert got == [True] * len(MISSING_TOKENS) + [False, False, False, False, True]
