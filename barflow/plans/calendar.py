"""Calendar spines: one row per day of a range, built on the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.dates import parse_date_strict


class BadDateRange(ValueError):
    """A first date after the run date."""


def checked_days(first: Column, last: Column) -> Column:
    """Every day from ``first`` to ``last`` inclusive; raises if ``first`` is after ``last``."""
    return F.when(
        first <= last, F.sequence(first, last)
    ).otherwise(
        F.raise_error(F.concat(F.lit("bad date range: first date "), first.cast("string"),
                               F.lit(" is after the run date "), last.cast("string")))
        .cast("array<date>")
    )


def date_spine(runs: DataFrame, lookback_days: int = 1, id_col: str = "run_id",
               first_col: str = "first_extract_date", as_of_col: str = "as_of") -> DataFrame:
    """Per run, every calendar day from ``first - lookback`` to ``as_of``.

    A first date after the run date fails the query.  A first date equal to
    the run date gives ``lookback + 1`` days.
    """
    first = parse_date_strict(first_col)
    as_of = parse_date_strict(as_of_col)
    days = F.when(first <= as_of, F.sequence(F.date_sub(first, lookback_days), as_of)).otherwise(
        checked_days(first, as_of)
    )
    return runs.select(F.col(id_col), F.explode(days).alias("spine_date"))


def weekdays(first: str, last: str, spark: SparkSession) -> DataFrame:
    """Monday-to-Friday dates of [first, last] as ``_d``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)))).alias("_d")
    ).where(~F.dayofweek("_d").isin(1, 7))
