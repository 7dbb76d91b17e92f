"""What counts as a missing value in a bar.

Source files mark gaps in many ways.  A cell is missing when it is null, when a
floating-point cell is NaN, or when a text cell equals one of the tokens below
exactly (case-sensitive, no trimming: ``" NA"`` is a value, not a gap).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

# Text that stands for a missing value (the usual CSV null markers).
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def is_present(column: str | Column, data_type: DataType) -> Column:
    """True where the cell holds a value: not null, not NaN, not a missing token.

    Written as plain conjunctions so that Catalyst can push the not-null part
    into the scan.
    """
    col = F.col(column) if isinstance(column, str) else column
    cond = col.isNotNull()
    if isinstance(data_type, (DoubleType, FloatType)):
        cond = cond & ~F.isnan(col)
    elif isinstance(data_type, StringType):
        cond = cond & ~col.isin(*MISSING_TOKENS)
    return cond


def is_missing(column: str | Column, data_type: DataType) -> Column:
    """True where the cell is null, NaN (floating types) or a missing token (text)."""
    return ~is_present(column, data_type)


def missing_or_null(column: str | Column, data_type: DataType) -> Column:
    """The cell itself, or null where it is missing (NaN and tokens become null)."""
    col = F.col(column) if isinstance(column, str) else column
    return F.when(is_present(col, data_type), col)
