"""Command line: run the incremental job over a store of CSV bar objects.

    python -m barflow --source s3a://bucket/bars --target s3a://bucket/reports \\
        --first 2024-10-01 --as-of 2025-09-30 [--format csv] [--cutoff resume]

The run reads the ledger under the target, reports the outstanding days,
publishes the report under a run-stamped name and records the days.
"""

from __future__ import annotations

import argparse
import datetime as dt

from barflow.config import JobConfig
from barflow.plans.job import run_incremental
from barflow.session import build_session
from barflow.sources.store import FileBarSource


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="barflow", description=__doc__.splitlines()[0])
    parser.add_argument("--source", required=True, help="root of the CSV bar objects")
    parser.add_argument("--target", required=True, help="root for reports and the ledger")
    parser.add_argument("--first", required=True, help="first reported day, YYYY-MM-DD")
    parser.add_argument("--as-of", default=dt.date.today().isoformat(), help="run date, YYYY-MM-DD")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--ledger", default="meta_file.csv", help="ledger path below the target")
    parser.add_argument("--cutoff", default="configured", choices=["configured", "resume"])
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    config = JobConfig(first_extract_date=args.first, trg_format=args.format,
                       ledger_path=args.ledger, cutoff=args.cutoff)
    result = run_incremental(spark, FileBarSource(spark, args.source), args.target, config,
                             args.as_of, dt.datetime.now())
    print(f"scanned {len(result.scanned)} days, recorded {len(result.recorded)}, "
          f"report {result.report_path or 'not written (empty)'}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
