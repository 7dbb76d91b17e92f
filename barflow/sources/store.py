"""Source stores of bar objects.

Bars arrive as CSV objects whose keys start with their date (``YYYY-MM-DD``).
Two stores read them:

* :class:`TableBarSource` holds bars already landed in a table, each with the
  key of the object it came from (``source_key``), next to the store's object
  listing.  Selecting a day's objects is a filter on the key, pushed into the
  Parquet scan as a key range so that row groups of other days are skipped.
* :class:`FileBarSource` reads the CSV objects themselves below a root folder.

Both select objects by key prefix, never by the bars' own ``Date``: a late bar
filed under the next day's object belongs to that next day's extraction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.functions.dates import ntz_literal
from barflow.session import broadcast_if_small
from barflow.sources import csv_objects


def _next_day(day: str) -> str:
    return (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()


def key_in_dates(key_col: str, dates: list[str]):
    """A predicate on object keys starting with one of ``dates``.

    The range on the key is pushed down to the scan; the exact prefix test
    keeps the selection exact.
    """
    lo, hi = min(dates), _next_day(max(dates))
    col = F.col(key_col)
    return (col >= F.lit(lo)) & (col < F.lit(hi)) & F.substring(col, 1, 10).isin(*dates)


class TableBarSource:
    """Bars landed in a table with their ``source_key``, plus the object listing."""

    def __init__(self, bars: DataFrame, listing: DataFrame | None = None,
                 key_col: str = "source_key"):
        self.bars = bars
        self.listing = listing
        self.key_col = key_col

    def objects(self) -> DataFrame:
        return self.listing

    def extract(self, dates: list[str], visible_at: dt.datetime | None = None) -> DataFrame:
        """All bars of objects whose key starts with one of ``dates``.

        With ``visible_at``, only objects listed as landed at or before that time
        count.  No dates gives a typed empty table.
        """
        if not dates:
            return self.bars.where(F.lit(False))
        selected = self.bars.where(key_in_dates(self.key_col, dates))
        if self.listing is not None:
            # Only objects the store lists count; with ``visible_at`` only those
            # landed by then.  Unless they are many, the bars are neither shuffled
            # nor sorted for this.
            landed = self.listing.where(key_in_dates("object_key", dates))
            if visible_at is not None:
                landed = landed.where(F.col("last_modified").cast("timestamp_ntz")
                                      <= ntz_literal(visible_at))
            keys = landed.select(F.col("object_key").alias(self.key_col))
            selected = selected.join(broadcast_if_small(keys, keys.count()), self.key_col,
                                     "left_semi").select(*self.bars.columns)
        elif visible_at is not None:
            raise ValueError("a visibility time needs the object listing")
        return selected


class FileBarSource:
    """CSV bar objects stored below ``root``, keyed by their path relative to it.

    ``renamed`` maps the header names of another feed to the bar columns.
    """

    def __init__(self, spark: SparkSession, root: str, align_by_name: bool = True,
                 renamed: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.align_by_name = align_by_name
        self.renamed = renamed

    def objects(self) -> DataFrame:
        return csv_objects.list_objects(self.spark, self.root)

    def extract(self, dates: list[str], visible_at: dt.datetime | None = None) -> DataFrame:
        """All bars of objects whose key starts with one of ``dates`` (listing only those days)."""
        if not dates:
            return self.spark.createDataFrame([], csv_objects.bar_schema_with_key())
        listing = csv_objects.list_objects(self.spark, self.root, dates).where(
            key_in_dates("object_key", dates))
        if visible_at is not None:
            listing = listing.where(F.col("last_modified") <= ntz_literal(visible_at))
        return csv_objects.read_objects(self.spark, self.root, listing,
                                        align_by_name=self.align_by_name, renamed=self.renamed)
