"""Numeric column expressions of the report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(column: str | Column) -> Column:
    """Round to two decimals, halves to even, on the binary value.

    ``n / 100`` where ``n`` is the integer nearest to ``x * 100`` (the product in
    double precision), halves going to the even integer; so 0.125, 0.575 and
    1.015 give 0.12, 0.57 and 1.01.  Spark's ``round``/``bround`` round the
    decimal rendering instead and differ on such values.  Nulls and infinities
    stay; a negative zero becomes 0.0.
    """
    scaled = F.rint(_col(column) * F.lit(100.0)) / F.lit(100.0)
    return F.when(scaled == 0.0, F.lit(0.0)).otherwise(scaled)


def percent_change(current: str | Column, previous: str | Column) -> Column:
    """``((current - previous) / previous) * 100`` in double precision.

    Null when ``previous`` is null, or when both are 0; plus or minus infinity
    when only ``previous`` is 0.  Written without a division by zero so that it
    also runs under ANSI mode.
    """
    cur = _col(current)
    prev = _col(previous)
    return (
        F.when(prev.isNull() | cur.isNull(), F.lit(None).cast("double"))
        .when(
            prev == 0.0,
            F.when(cur > 0.0, F.lit(float("inf")))
            .when(cur < 0.0, F.lit(float("-inf")))
            .otherwise(F.lit(None).cast("double")),
        )
        .otherwise(((cur - prev) / prev) * F.lit(100.0))
    )
