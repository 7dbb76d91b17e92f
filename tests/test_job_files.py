"""The incremental job end to end over CSV objects in a folder: backfill, rerun, resume.

The bars are the classic nine-bar example, one CSV object per bar.
"""

from __future__ import annotations

import datetime as dt
import os

from barflow.__main__ import main
from barflow.config import JobConfig
from barflow.plans.job import run_incremental
from barflow.plans.ledger import Ledger
from barflow.sources import sinks
from barflow.sources.store import FileBarSource
from barflow.operators.report import report_schema
from barflow.config import PUBLISHED_TARGET
from tests.test_report_cases import GOLDEN_BARS, GOLDEN_REPORT

HEADER = "ISIN,Mnemonic,Date,Time,StartPrice,EndPrice,MinPrice,MaxPrice,TradedVolume"


def stage(root):
    for bar in GOLDEN_BARS:
        key = f"{bar[2]}/{bar[2]}_BINS_XETR{bar[3][:2]}.csv"
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(HEADER + "\n" + ",".join(str(v) for v in bar) + "\n")


def test_backfill_rerun_and_resume(spark, scratch):
    source_root, target = os.path.join(scratch, "bars"), os.path.join(scratch, "out")
    stage(source_root)
    source = FileBarSource(spark, source_root)
    config = JobConfig(first_extract_date="2021-04-17")

    first = run_incremental(spark, source, target, config, "2021-04-19", dt.datetime(2021, 4, 20, 6))
    assert first.scanned == ["2021-04-16", "2021-04-17", "2021-04-18", "2021-04-19"]
    assert first.report_path.endswith("report1/daily_report1_20210420_060000.parquet")
    written = sinks.read_table(spark, first.report_path, "parquet",
                               schema=report_schema(PUBLISHED_TARGET))
    assert "change_prev_closing_%" in written.columns
    assert sorted(tuple(r) for r in written.collect()) == GOLDEN_REPORT
    ledger = Ledger(spark, os.path.join(target, "meta_file.csv"))
    assert sorted(r[0] for r in ledger.read().collect()) == ["2021-04-17", "2021-04-18", "2021-04-19"]

    again = run_incremental(spark, source, target, config, "2021-04-19", dt.datetime(2021, 4, 20, 7))
    assert again.report_path is None and again.scanned == [] and again.report.count() == 0
    assert ledger.read().count() == 3

    resumed = run_incremental(spark, source, target, config, "2021-04-20", dt.datetime(2021, 4, 21, 6))
    assert resumed.scanned == ["2021-04-19", "2021-04-20"]
    (row,) = resumed.report.collect()
    assert row["Date"] == "2021-04-19" and row["change_prev_closing_%"] is None
    assert sorted(r[0] for r in ledger.read().collect()) == [
        "2021-04-17", "2021-04-18", "2021-04-19", "2021-04-19", "2021-04-20"]


def test_command_line_run_writes_csv(spark, scratch, capsys):
    source_root, target = os.path.join(scratch, "bars"), os.path.join(scratch, "out")
    stage(source_root)
    assert main(["--source", source_root, "--target", target, "--first", "2021-04-17",
                 "--as-of", "2021-04-19", "--format", "csv"]) == 0
    assert "scanned 4 days, recorded 3" in capsys.readouterr().out
    reports = os.listdir(os.path.join(target, "report1"))
    assert len(reports) == 1 and reports[0].endswith(".csv")
