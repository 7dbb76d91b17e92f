"""Writing and reading whole tables as CSV or Parquet.

Only ``csv`` and ``parquet`` are accepted.  A guarded write checks emptiness
first: an empty table writes nothing (whatever the format) and leaves existing
data alone.  CSV is written with a header, without trimming text, with NaN
written as an empty field, so that it reads back unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMATS = ("csv", "parquet")


class WrongFormat(ValueError):
    """A table format other than csv or parquet."""


def check_format(fmt: str) -> str:
    if fmt not in FORMATS:
        raise WrongFormat(f"format {fmt!r} is not one of {FORMATS}")
    return fmt


def _nan_to_null(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def csv_writer(df: DataFrame):
    return (_nan_to_null(df).write.option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


# Read-side marker for null: an unquoted empty field reads as this marker and so
# as null, while a quoted empty field (an empty text) stays an empty text.
NULL_MARKER = "\u0001null\u0001"


def csv_reader(spark: SparkSession, schema: T.StructType | None = None, multi_line: bool = False):
    """A CSV reader matching :func:`csv_writer`.

    ``multi_line`` allows quoted fields holding line breaks, at the price of
    reading each file in one task; without it large files split across tasks.
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
              .option("nullValue", NULL_MARKER)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema is not None:
        reader = reader.schema(schema)
    return reader


def write_table(df: DataFrame, path: str, fmt: str, mode: str = "errorifexists") -> None:
    """Write ``df`` to ``path`` as ``fmt``.

    An existing target is an error unless ``mode="overwrite"`` asks to replace it.
    """
    check_format(fmt)
    if fmt == "csv":
        csv_writer(df).mode(mode).csv(path)
    else:
        df.write.mode(mode).parquet(path)


def read_table(spark: SparkSession, path: str, fmt: str,
               schema: T.StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Read a table written by :func:`write_table` (CSV needs ``schema`` for types)."""
    check_format(fmt)
    if fmt == "csv":
        return csv_reader(spark, schema, multi_line).csv(path)
    return spark.read.parquet(path)


def write_guarded(df: DataFrame, path: str, fmt: str, mode: str = "errorifexists") -> bool:
    """Write a non-empty table; return False, writing nothing, for an empty one.

    Emptiness is checked before the format, so an empty table with an unknown
    format succeeds.  Callers that also use ``df`` afterwards should persist or
    checkpoint it first, so that the check and the write do not both compute it.
    """
    if df.isEmpty():
        return False
    write_table(df, path, fmt, mode)
    return True


def stamped_key(prefix: str, run_ts: dt.datetime, fmt: str,
                stamp_format: str = "%Y%m%d_%H%M%S") -> str:
    """A run-stamped object name: ``prefix + stamp + '.' + fmt``."""
    return f"{prefix}{run_ts.strftime(stamp_format)}.{fmt}"


def publish_report(report: DataFrame, root: str, prefix: str, run_ts: dt.datetime, fmt: str,
                   stamp_format: str = "%Y%m%d_%H%M%S") -> str | None:
    """Write a report under a new run-stamped name below ``root``; None when it is empty.

    Earlier reports keep their own stamps and are never touched.
    """
    path = f"{root.rstrip('/')}/{stamped_key(prefix, run_ts, fmt, stamp_format)}"
    return path if write_guarded(report, path, fmt, mode="errorifexists") else None
