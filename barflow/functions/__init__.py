"""Column expressions shared by the operators: completeness, rounding, change, dates."""

from barflow.functions.dates import (
    format_date,
    format_ledger_stamp,
    format_report_stamp,
    parse_date_lenient,
    parse_date_strict,
    parse_ledger_stamp,
)
from barflow.functions.missing import MISSING_TOKENS, is_missing, is_present, missing_or_null
from barflow.functions.numeric import percent_change, round2

__all__ = [
    "MISSING_TOKENS",
    "format_date",
    "format_ledger_stamp",
    "format_report_stamp",
    "is_missing",
    "is_present",
    "missing_or_null",
    "parse_date_lenient",
    "parse_date_strict",
    "parse_ledger_stamp",
    "percent_change",
    "round2",
]
