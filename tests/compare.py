"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("price_bars", "bar_objects", "ingest_ledger", "job_runs")


def duckdb_rows(folder: str, statement: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.isdir(path):
            path = f"{path}/*.parquet"
        if os.path.exists(path) or path.endswith("*.parquet"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(statement)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        if math.isinf(value):
            return ("inf", value > 0)
        # Sums may be taken in another order, which shows in a double's last digits.
        return ("num", float(f"{round(value, 9):.13g}"))
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_norm(v) for v in value))
    if value is None:
        return ("null",)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    return ("v", value)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, folder: str, statement: str, ordered: bool = False) -> None:
    """The Spark DataFrame equals the statement's result as a multiset (or list)."""
    cols, expected = duckdb_rows(folder, statement)
    got_cols = spark_df.columns
    assert got_cols == cols, (got_cols, cols)
    got = [tuple(r) for r in spark_df.collect()]
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in got]
        b = [tuple(_norm(v) for v in r) for r in expected]
        assert a == b
        return
    a, b = normalise(got), normalise(expected)
    assert len(a) == len(b), (len(a), len(b))
    if a != b:
        diff = [(x, y) for x, y in zip(a, b) if x != y][:5]
        raise AssertionError(f"rows differ, first pairs: {diff}")
