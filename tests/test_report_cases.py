"""The daily report on small inputs built here, including odd rows.

Nine bars with their expected report; other bars are made up.
"""

from __future__ import annotations

import contextlib
import io
import math

import pytest
from barflow.config import SourceColumns, TargetColumns
from barflow.operators import report

SCHEMA = ("ISIN string, Mnemonic string, Date string, Time string, StartPrice double, "
          "EndPrice double, MinPrice double, MaxPrice double, TradedVolume bigint")

# The nine bars of the classic example: one instrument over five days.
GOLDEN_BARS = [
    ("AT0000A0E9W5", "SANT", "2021-04-15", "12:00", 20.19, 18.45, 18.20, 20.33, 877),
    ("AT0000A0E9W5", "SANT", "2021-04-16", "15:00", 18.27, 21.19, 18.27, 21.34, 987),
    ("AT0000A0E9W5", "SANT", "2021-04-17", "13:00", 20.21, 18.27, 18.21, 20.42, 633),
    ("AT0000A0E9W5", "SANT", "2021-04-17", "14:00", 18.27, 21.19, 18.27, 21.34, 455),
    ("AT0000A0E9W5", "SANT", "2021-04-18", "07:00", 20.58, 19.27, 18.89, 20.58, 9066),
    ("AT0000A0E9W5", "SANT", "2021-04-18", "08:00", 19.27, 21.14, 19.27, 21.14, 1220),
    ("AT0000A0E9W5", "SANT", "2021-04-19", "07:00", 23.58, 23.58, 23.58, 23.58, 1035),
    ("AT0000A0E9W5", "SANT", "2021-04-19", "08:00", 23.58, 24.22, 23.31, 24.34, 1028),
    ("AT0000A0E9W5", "SANT", "2021-04-19", "09:00", 24.22, 22.21, 22.21, 25.01, 1523),
]

GOLDEN_REPORT = [
    ("AT0000A0E9W5", "2021-04-17", 20.21, 18.27, 18.21, 21.34, 1088, 10.62),
    ("AT0000A0E9W5", "2021-04-18", 20.58, 19.27, 18.89, 21.14, 10286, 1.83),
    ("AT0000A0E9W5", "2021-04-19", 23.58, 24.22, 22.21, 25.01, 3586, 14.58),
]


def bars(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_golden_report(spark):
    got = report.daily_report(bars(spark, GOLDEN_BARS[1:]), cutoff="2021-04-17")
    assert got.columns == report.report_schema().names
    assert rows_of(got) == GOLDEN_REPORT


def test_golden_report_does_not_depend_on_order_or_partitioning(spark):
    shuffled = bars(spark, list(reversed(GOLDEN_BARS[1:]))).repartition(5)
    assert rows_of(report.daily_report(shuffled, cutoff="2021-04-17")) == GOLDEN_REPORT


def test_close_is_the_last_start_price_and_change_uses_previous_open(spark):
    got = {r["Date"]: r for r in report.daily_report(bars(spark, GOLDEN_BARS)).collect()}
    assert got["2021-04-16"]["closing_price_eur"] == 18.27
    assert got["2021-04-18"]["change_prev_closing_pct"] == 1.83
    assert got["2021-04-15"]["change_prev_closing_pct"] is None


def test_two_instruments_never_borrow_a_previous_price(spark):
    rows = [
        ("B", "b", "2024-01-02", "09:00", 10.0, 10.0, 10.0, 10.0, 1),
        ("A", "a", "2024-01-01", "09:00", 50.0, 50.0, 50.0, 50.0, 1),
        ("A", "a", "2024-01-02", "09:00", 55.0, 55.0, 55.0, 55.0, 1),
    ]
    got = {(r["ISIN"], r["Date"]): r["change_prev_closing_pct"]
           for r in report.daily_report(bars(spark, rows)).collect()}
    assert got == {("A", "2024-01-01"): None, ("A", "2024-01-02"): 10.0, ("B", "2024-01-02"): None}


def test_bars_sharing_a_minute_break_ties_by_price(spark):
    rows = [
        ("X", "x", "2024-01-01", "09:00", 7.0, 7.0, 7.0, 7.0, 1),
        ("X", "x", "2024-01-01", "09:00", 5.0, 5.0, 5.0, 5.0, 1),
    ]
    (r,) = report.daily_report(bars(spark, rows)).collect()
    assert (r["opening_price_eur"], r["closing_price_eur"]) == (5.0, 7.0)


@pytest.mark.parametrize("token", ["NA", "", "null", "#N/A", "<NA>", None])
def test_a_missing_mnemonic_drops_the_bar(spark, token):
    rows = [
        ("X", token, "2024-01-01", "09:00", 1.0, 1.0, 1.0, 1.0, 1),
        ("X", "x", "2024-01-01", "10:00", 2.0, 2.0, 2.0, 2.0, 1),
    ]
    (r,) = report.daily_report(bars(spark, rows)).collect()
    assert r["opening_price_eur"] == 2.0 and r["daily_traded_volume"] == 1


def test_text_with_spaces_is_not_a_missing_token(spark):
    rows = [("X", " NA", "2024-01-01", "09:00", 1.0, 1.0, 1.0, 1.0, 1)]
    assert report.drop_incomplete_rows(bars(spark, rows)).count() == 1


def test_nan_price_drops_the_bar(spark):
    rows = [("X", "x", "2024-01-01", "09:00", 1.0, float("nan"), 1.0, 1.0, 1),
            ("X", "x", "2024-01-01", "09:01", 1.0, 1.0, 1.0, 1.0, None)]
    assert report.drop_incomplete_rows(bars(spark, rows)).count() == 0


def test_all_incomplete_input_gives_an_empty_typed_report(spark):
    rows = [("X", None, "2024-01-01", "09:00", 1.0, 1.0, 1.0, 1.0, 1)]
    got = report.daily_report(bars(spark, rows))
    assert got.count() == 0
    assert got.schema == report.report_schema()


def test_columnless_input_gives_an_empty_typed_report(spark):
    got = report.daily_report(spark.createDataFrame([], "struct<>"))
    assert got.count() == 0 and got.schema == report.report_schema()


def test_zero_previous_open_gives_infinity_or_null(spark):
    rows = [
        ("P", "p", "2024-01-01", "09:00", 0.0, 0.0, 0.0, 0.0, 1),
        ("P", "p", "2024-01-02", "09:00", 1.0, 1.0, 1.0, 1.0, 1),
        ("N", "n", "2024-01-01", "09:00", 0.0, 0.0, 0.0, 0.0, 1),
        ("N", "n", "2024-01-02", "09:00", -1.0, -1.0, -1.0, -1.0, 1),
        ("Z", "z", "2024-01-01", "09:00", 0.0, 0.0, 0.0, 0.0, 1),
        ("Z", "z", "2024-01-02", "09:00", 0.0, 0.0, 0.0, 0.0, 1),
    ]
    got = {r["ISIN"]: r["change_prev_closing_pct"]
           for r in report.daily_report(bars(spark, rows), cutoff="2024-01-02").collect()}
    assert got["P"] == math.inf and got["N"] == -math.inf and got["Z"] is None


def test_rounding_is_half_even_on_the_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (0.575,), (1.015,), (-0.001,), (2.675,)], "x double")
    from barflow.functions.numeric import round2

    got = [r[0] for r in df.select(round2("x")).collect()]
    # 2.675 * 100 is exactly 267.5 in double precision, which rounds to the even 268.
    assert got == [0.12, 0.57, 1.01, 0.0, 2.68]
    assert math.copysign(1.0, got[3]) == 1.0


def test_repeated_rows_each_count(spark):
    row = ("X", "x", "2024-01-01", "09:00", 1.0, 1.0, 1.0, 1.0, 5)
    (r,) = report.daily_report(bars(spark, [row, row])).collect()
    assert r["daily_traded_volume"] == 10


def test_cutoff_applies_after_the_previous_open_is_found(spark):
    rows = [
        ("X", "x", "2024-01-05", "09:00", 10.0, 10.0, 10.0, 10.0, 1),
        ("X", "x", "2024-01-08", "09:00", 11.0, 11.0, 11.0, 11.0, 1),
    ]
    (r,) = report.daily_report(bars(spark, rows), cutoff="2024-01-08").collect()
    assert r["change_prev_closing_pct"] == 10.0


def test_configured_names_are_honoured(spark):
    src = SourceColumns(isin="id", date="day", time="minute", start_price="first",
                        end_price="last", min_price="low", max_price="high",
                        traded_volume="qty", mnemonic="sym")
    tgt = TargetColumns(isin="isin", date="date", opening_price="open", change="chg")
    df = bars(spark, GOLDEN_BARS[1:]).toDF(*src.ordered)
    got = report.daily_report(df, cutoff="2021-04-17", src=src, tgt=tgt)
    assert got.columns == tgt.ordered
    assert rows_of(got) == GOLDEN_REPORT


def test_a_missing_configured_column_is_an_error(spark):
    with pytest.raises(ValueError):
        report.project_columns(bars(spark, GOLDEN_BARS).drop("Mnemonic"))


def test_close_basis_measures_against_previous_close(spark):
    got = {r["Date"]: r["change_prev_closing_pct"] for r in report.daily_report(
        bars(spark, GOLDEN_BARS[1:]), change_basis="close").collect()}
    # 2021-04-18 opens at 20.58 against the 2021-04-17 close of 18.27.
    assert got["2021-04-18"] == round((20.58 - 18.27) / 18.27 * 100, 2)


def _plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def test_report_plan_has_no_python_two_exchanges_and_the_cutoff_above_the_window(spark, small):
    from barflow.jobs import reports

    text = _plan_text(reports.daily_report(spark, small))
    assert "EvalPython" not in text
    assert text.count("Exchange hashpartitioning") == 2
    lines = text.splitlines()
    window = next(i for i, line in enumerate(lines) if "Window [" in line)
    cutoff = next(i for i, line in enumerate(lines) if "Filter" in line and "2024-10-01" in line)
    assert cutoff < window, "the cutoff filter must sit above the window"


def test_bar_scan_reads_only_the_report_columns(spark, small):
    from barflow.jobs import reports

    text = _plan_text(reports.daily_report(spark, small))
    schema_line = next(line for line in text.splitlines() if "ReadSchema" in line)
    assert "SecurityDesc" not in schema_line and "source_key" not in schema_line
