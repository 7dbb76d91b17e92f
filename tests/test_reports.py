"""Report jobs against the DuckDB statements beside them."""

from __future__ import annotations

import pytest

from barflow.jobs import reports
from tests.compare import assert_same

CASES = [
    ("daily_report", reports.daily_report, reports.DAILY_REPORT_SQL),
    ("daily_ohlcv", reports.daily_ohlcv, reports.DAILY_OHLCV_SQL),
    ("project_columns", reports.project_columns, reports.PROJECT_COLUMNS_SQL),
    ("drop_incomplete_rows", reports.drop_incomplete_rows, reports.DROP_INCOMPLETE_ROWS_SQL),
    ("opening_price", reports.opening_price, reports.OPENING_PRICE_SQL),
    ("closing_price", reports.closing_price, reports.CLOSING_PRICE_SQL),
    ("previous_day_price", reports.previous_day_price, reports.PREVIOUS_DAY_PRICE_SQL),
    ("percent_change", reports.percent_change, reports.PERCENT_CHANGE_SQL),
    ("round_measures", reports.round_measures, reports.ROUND_MEASURES_SQL),
    ("filter_from_date", reports.filter_from_date, reports.FILTER_FROM_DATE_SQL),
    ("shape_report_columns", reports.shape_report_columns, reports.SHAPE_REPORT_COLUMNS_SQL),
    ("empty_input_report", reports.empty_input_report, reports.EMPTY_INPUT_REPORT_SQL),
    ("report_close_basis", reports.report_close_basis, reports.REPORT_CLOSE_BASIS_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_report_job_matches_sql(spark, small, name, job, statement):
    assert_same(job(spark, small), small, statement)


def test_ordered_report_is_in_key_order(spark, small):
    assert_same(reports.ordered_report(spark, small), small, reports.ORDERED_REPORT_SQL,
                ordered=True)


ODD_CASES = [c for c in CASES if c[0] in (
    "daily_report", "drop_incomplete_rows", "round_measures", "report_close_basis")]


@pytest.mark.parametrize("name,job,statement", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_report_job_on_odd_rows(spark, data_root, name, job, statement):
    """The copy of the tables with nulls, repeated rows and repeated keys, when present."""
    import os

    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows copy of the tables")
    assert_same(job(spark, folder), folder, statement)
