"""The processed-dates ledger.

The ledger is a CSV dataset with a header: ``source_data`` (a processed day,
``YYYY-MM-DD``) and ``datetime_of_processing`` (the run stamp).  Runs only ever
append to it, as new part files, so a failed run can never destroy what earlier
runs recorded.  It is read without a schema so that a wrong header is caught,
and an absent ledger means that no day has been processed yet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions.dates import parse_date_lenient

DATE_COL = "source_data"
STAMP_COL = "datetime_of_processing"
STAMP_FORMAT = "%Y-%m-%d %H%M%S"

LEDGER_SCHEMA = T.StructType([
    T.StructField(DATE_COL, T.StringType()),
    T.StructField(STAMP_COL, T.StringType()),
])


class WrongLedger(ValueError):
    """A ledger without the ``source_data`` column."""


def validate(ledger: DataFrame) -> DataFrame:
    """The ledger itself, or :class:`WrongLedger` if it lacks ``source_data``."""
    if DATE_COL not in ledger.columns:
        raise WrongLedger(f"ledger has no {DATE_COL} column: {ledger.columns}")
    return ledger


def ledger_read(ledger: DataFrame) -> DataFrame:
    """Validated ledger rows, repeats kept, with each recorded day parsed as ``processed_date``."""
    validate(ledger)
    return ledger.select(DATE_COL, STAMP_COL,
                         parse_date_lenient(F.col(DATE_COL)).alias("processed_date"))


def processed_dates(ledger: DataFrame) -> DataFrame:
    """The distinct days the ledger records (``processed_date``)."""
    return ledger_read(ledger).select("processed_date").distinct()


def ledger_rows(days: DataFrame, run_ts: dt.datetime, date_col: str = "record_date") -> DataFrame:
    """New ledger rows: one per day, all with the run's stamp."""
    return days.select(
        F.date_format(F.col(date_col), "yyyy-MM-dd").alias(DATE_COL),
        F.lit(run_ts.strftime(STAMP_FORMAT)).alias(STAMP_COL),
    )


class Ledger:
    """An append-only CSV ledger at ``path``.

    ``path`` may also be a single CSV file that another system left.  It is never changed: new
    rows go to a folder beside it, named ``path`` and ``.days``, and both are read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._appended = None

    def read(self) -> DataFrame | None:
        """The stored rows as text, validated; None when the ledger does not exist."""
        df = self._stored(self.path)
        if df is None or not df.columns:
            return None
        validate(df)
        added = self._stored(f"{self.path}.days") if self._is_file(df) else None
        return df if added is None else df.unionByName(added, allowMissingColumns=True)

    def _stored(self, path: str) -> DataFrame | None:
        try:
            return (self.spark.read.option("header", True).option("inferSchema", False)
                    .option("ignoreLeadingWhiteSpace", False)
                    .option("ignoreTrailingWhiteSpace", False).option("escape", '"').csv(path))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                return None
            raise

    def _is_file(self, stored: DataFrame | None) -> bool:
        """Whether ``path`` itself is the one file that holds the rows."""
        files = stored.inputFiles() if stored is not None else []
        return len(files) == 1 and files[0].rsplit("/", 1)[-1] == self.path.rsplit("/", 1)[-1]

    def append(self, rows: DataFrame, validate: bool = True) -> None:
        """Validate the existing ledger, then add ``rows`` without rewriting anything.

        ``validate=False`` skips the check for a caller that has just read the
        ledger itself (one writer at a time is assumed).
        """
        if validate:
            self.read()
        if self._appended is None:
            beside = self._is_file(self._stored(self.path))
            self._appended = f"{self.path}.days" if beside else self.path
        # A run adds one row per day: one part file holds them.
        self._writer(rows).mode("append").csv(self._appended)

    def _writer(self, rows: DataFrame):
        return (rows.select(DATE_COL, STAMP_COL).coalesce(1).write.option("header", True)
                .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False))

    def append_days(self, days: DataFrame, run_ts: dt.datetime, date_col: str = "record_date",
                    validate: bool = True) -> None:
        self.append(ledger_rows(days, run_ts, date_col), validate)

    def compact_to(self, path: str) -> "Ledger":
        """Copy the ledger's rows, repeats kept, into one file at a new ``path``.

        Runs append one part file each; a long-lived ledger can be compacted
        this way and the job pointed at the new path.  Nothing is deleted, and
        an existing ``path`` is an error.
        """
        current = self.read()
        if current is None:
            raise ValueError(f"no ledger at {self.path}")
        self._writer(current).mode("errorifexists").csv(path)
        return Ledger(self.spark, path)

    def import_rows(self, ledger: DataFrame) -> None:
        """Seed the ledger from an existing table of ledger rows (kept as they are)."""
        validate(ledger)
        self.append(ledger.select(F.col(DATE_COL).cast("string"), F.col(STAMP_COL).cast("string")))
