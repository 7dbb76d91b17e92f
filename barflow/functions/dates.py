"""Date and stamp rendering and parsing.

Dates travel as ``YYYY-MM-DD`` text in bars, reports and the ledger.  The ledger
stamp is ``YYYY-MM-DD HHMMSS`` (older ledgers hold ``YYYY-MM-DD HH:MM:SS``) and a
report object is stamped ``YYYYMMDD_HHMMSS``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_date(column: str | Column) -> Column:
    """A date as ``YYYY-MM-DD`` text."""
    return F.date_format(_col(column), "yyyy-MM-dd")


def format_ledger_stamp(column: str | Column) -> Column:
    """A timestamp as the ledger's run stamp, ``YYYY-MM-DD HHMMSS``."""
    return F.date_format(_col(column), "yyyy-MM-dd HHmmss")


def format_report_stamp(column: str | Column) -> Column:
    """A timestamp as a report object's stamp, ``YYYYMMDD_HHMMSS``."""
    return F.date_format(_col(column), "yyyyMMdd_HHmmss")


def parse_date_strict(column: str | Column) -> Column:
    """Parse ``year-month-day`` text; invalid text raises instead of giving null."""
    col = _col(column)
    parsed = F.try_to_date(col, "yyyy-M-d")
    return F.when(
        col.isNull() | parsed.isNotNull(),
        parsed,
    ).otherwise(F.raise_error(F.concat(F.lit("not a valid date: "), col)).cast("date"))


def parse_date_lenient(column: str | Column) -> Column:
    """Parse a recorded date: ``year-month-day`` with optional leading zeros."""
    return parse_date_strict(F.trim(_col(column)))


def parse_ledger_stamp(column: str | Column) -> Column:
    """Read a ledger stamp in either of its formats as a zone-free timestamp (NTZ).

    Text in neither format gives null.
    """
    col = _col(column)
    return (
        F.when(col.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"),
               F.to_timestamp_ntz(col, F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(col.rlike(r"^\d{4}-\d{2}-\d{2} \d{6}$"),
              F.to_timestamp_ntz(col, F.lit("yyyy-MM-dd HHmmss")))
    )


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-free timestamp literal of a naive datetime (no session or process zone applied)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
