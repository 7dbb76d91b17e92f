"""Every job with a DuckDB statement beside it, compared on the smallest dataset."""

from __future__ import annotations

import pytest

from barflow.jobs import (analytics, arrival_jobs, audits, io_jobs, ledger_jobs, market, run_jobs,
                          streaming_jobs)
from tests.compare import assert_same


def _cases():
    out = []
    for module in (audits, analytics, market, ledger_jobs, io_jobs, run_jobs, arrival_jobs,
                   streaming_jobs):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[:-4].lower()
                fn = getattr(module, job, None)
                if callable(fn):
                    out.append((job, fn, getattr(module, name)))
    return out


CASES = _cases()


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, small, name, job, statement):
    assert_same(job(spark, small), small, statement)


def test_every_job_module_has_statements():
    assert len(CASES) >= 45


@pytest.mark.parametrize("name", ["late_objects", "ledger_repeated_dates", "format_dates",
                                  "reprocess_late_dates", "redelivered_objects"])
def test_time_results_do_not_depend_on_the_session_time_zone(spark, small, name):
    job, statement = next((fn, sql_text) for n, fn, sql_text in CASES if n == name)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        rows = job(spark, small).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    from tests.compare import duckdb_rows, normalise

    _, expected = duckdb_rows(small, statement)
    assert normalise([tuple(r) for r in rows]) == normalise(expected)
