"""Audit jobs: data quality of the bars, reconciliation of the object listing, ledger repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import tables
from barflow.functions.dates import parse_ledger_stamp
from barflow.jobs import sql
from barflow.operators import objects, quality
from barflow.session import new_workspace

BAR_COLS_SQL = ('ISIN, Mnemonic, SecurityDesc, SecurityType, Currency, SecurityID, "Date", '
                '"Time", StartPrice, MaxPrice, MinPrice, EndPrice, TradedVolume, NumberOfTrades')


def quarantine_incomplete_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Write every bar the report drops to a quarantine table, naming its missing columns.

    The quarantine is written apart from the report input and read back.
    """
    quarantined = quality.quarantine_incomplete_bars(tables.price_bars(spark, folder))
    path = new_workspace(spark, "quarantine") + "/quarantined_bars"
    quarantined.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _missing_case(col: str, name: str, kind: str) -> str:
    present = sql.text_present(col) if kind == "text" else (
        sql.price_present(col) if kind == "price" else f"({col} IS NOT NULL)")
    return f"CASE WHEN NOT {present} THEN '{name}' END"


_MISSING_LIST = "list_filter([" + ", ".join(
    [_missing_case(c, n, "text") for c, n in
     (("ISIN", "ISIN"), ("Mnemonic", "Mnemonic"), ('"Date"', "Date"), ('"Time"', "Time"))]
    + [_missing_case(c, c, "price") for c in ("StartPrice", "EndPrice", "MinPrice", "MaxPrice")]
    + [_missing_case("TradedVolume", "TradedVolume", "long")]
) + "], lambda x: x IS NOT NULL)"

QUARANTINE_INCOMPLETE_BARS_SQL = f"""SELECT *, {_MISSING_LIST} AS missing_columns
FROM price_bars
WHERE NOT ({sql.COMPLETE_CONDITION})"""


def bar_quality_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts of bars, complete and incomplete bars, exact repeats, zero and inverted prices."""
    return quality.bar_quality_by_date(tables.price_bars(spark, folder))


BAR_QUALITY_BY_DATE_SQL = f"""WITH flagged AS (
  SELECT *, ({sql.COMPLETE_CONDITION}) AS ok,
         (MinPrice IS NOT NULL AND MaxPrice IS NOT NULL AND NOT isnan(MinPrice)
          AND NOT isnan(MaxPrice) AND MinPrice > MaxPrice) AS inv,
         (StartPrice = 0 OR EndPrice = 0 OR MinPrice = 0 OR MaxPrice = 0) AS zero
  FROM price_bars
), grouped AS (
  SELECT "Date", count(*) AS n, bool_or(ok) AS ok, bool_or(zero) AS zero, bool_or(inv) AS inv
  FROM flagged
  GROUP BY {BAR_COLS_SQL}, source_key
)
SELECT "Date",
       CAST(sum(n) AS BIGINT) AS bars,
       CAST(sum(CASE WHEN ok THEN n ELSE 0 END) AS BIGINT) AS complete_bars,
       CAST(sum(CASE WHEN ok THEN 0 ELSE n END) AS BIGINT) AS incomplete_bars,
       CAST(sum(n - 1) AS BIGINT) AS repeated_rows,
       CAST(sum(CASE WHEN ok AND coalesce(zero, false) THEN n ELSE 0 END) AS BIGINT)
         AS zero_price_bars,
       CAST(sum(CASE WHEN inv THEN n ELSE 0 END) AS BIGINT) AS inverted_bars
FROM grouped
GROUP BY "Date\""""


def duplicate_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars occurring more than once, with their number of copies and object keys."""
    return quality.duplicate_bars(tables.price_bars(spark, folder))


DUPLICATE_BARS_SQL = f"""SELECT {BAR_COLS_SQL}, count(*) AS copies,
       list_sort(list_distinct(list(source_key))) AS keys
FROM price_bars
GROUP BY {BAR_COLS_SQL}
HAVING count(*) > 1"""


def price_sanity_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Bars whose prices contradict each other or are not positive."""
    return quality.price_sanity_violations(tables.price_bars(spark, folder))


def _ok(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))"


def _outside(c: str) -> str:
    return (f"(({_ok(c)} AND {_ok('MinPrice')} AND {c} < MinPrice) OR "
            f"({_ok(c)} AND {_ok('MaxPrice')} AND {c} > MaxPrice))")


_NON_POSITIVE = " OR ".join(f"({_ok(c)} AND {c} <= 0)"
                            for c in ("StartPrice", "EndPrice", "MinPrice", "MaxPrice"))

PRICE_SANITY_VIOLATIONS_SQL = f"""WITH checked AS (
  SELECT *, list_filter([
    CASE WHEN {_ok('MinPrice')} AND {_ok('MaxPrice')} AND MinPrice > MaxPrice
         THEN 'min_above_max' END,
    CASE WHEN {_outside('StartPrice')} THEN 'start_outside_range' END,
    CASE WHEN {_outside('EndPrice')} THEN 'end_outside_range' END,
    CASE WHEN {_NON_POSITIVE} THEN 'non_positive_price' END
  ], lambda x: x IS NOT NULL) AS violations
  FROM price_bars
)
SELECT * FROM checked WHERE len(violations) > 0"""


def late_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars filed under a later day's object than their own trading day."""
    return quality.late_bars(tables.price_bars(spark, folder))


LATE_BARS_SQL = """SELECT *, substr(source_key, 1, 10) AS key_date
FROM price_bars
WHERE "Date" <> substr(source_key, 1, 10)"""


def instrument_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Instruments whose descriptive attributes disagree across bars."""
    return quality.instrument_attribute_conflicts(tables.price_bars(spark, folder))


INSTRUMENT_ATTRIBUTE_CONFLICTS_SQL = "WITH long AS (\n" + "\n  UNION ALL\n".join(
    f"""  SELECT ISIN, '{a}' AS attribute, trim(CAST({a} AS VARCHAR)) AS v FROM price_bars
  WHERE {a} IS NOT NULL""" + (f" AND {a} NOT IN ({sql.TOKENS})" if a != "SecurityID" else "")
    for a in quality.ATTRIBUTES
) + """
)
SELECT ISIN, attribute, list_sort(list(DISTINCT v)) AS attribute_values
FROM long
GROUP BY ISIN, attribute
HAVING count(DISTINCT v) >= 2"""


# Prefix listed by list_files_by_prefix: the keys of 10 to 19 February 2025.
LISTING_PREFIX = "2025-02-1"


def list_files_by_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Stored objects whose key starts with a prefix, with their sizes."""
    return objects.list_files_by_prefix(tables.bar_objects(spark, folder), LISTING_PREFIX)


LIST_FILES_BY_PREFIX_SQL = f"""SELECT object_key, size_bytes FROM bar_objects
WHERE starts_with(object_key, '{LISTING_PREFIX}')"""


def late_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Objects that landed more than an hour after their hour ended."""
    return objects.late_objects(tables.bar_objects(spark, folder))


_EXPECTED_SQL = ("(CAST(substr(object_key, 1, 10) AS TIMESTAMP) + "
                 "to_hours(CAST(regexp_extract(object_key, 'XMKT([0-9]{2})', 1) AS INTEGER) + 2))")

LATE_OBJECTS_SQL = f"""SELECT object_key, {_EXPECTED_SQL} AS expected_by, last_modified,
       CAST(floor(epoch_us(last_modified - {_EXPECTED_SQL}) / 60000000) AS BIGINT) AS delay_minutes
FROM bar_objects
WHERE last_modified > {_EXPECTED_SQL}"""


def empty_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Stored objects that hold no bars."""
    return objects.empty_objects(tables.bar_objects(spark, folder), tables.price_bars(spark, folder))


EMPTY_OBJECTS_SQL = """SELECT object_key, size_bytes FROM bar_objects
WHERE object_key NOT IN (SELECT source_key FROM price_bars WHERE source_key IS NOT NULL)"""


def object_bar_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per object key, whether it is listed and how many bars were read from it."""
    return objects.object_bar_counts(tables.bar_objects(spark, folder),
                                     tables.price_bars(spark, folder))


OBJECT_BAR_COUNTS_SQL = """WITH counts AS (
  SELECT source_key, count(*) AS n FROM price_bars GROUP BY source_key
)
SELECT coalesce(o.object_key, c.source_key) AS object_key,
       o.object_key IS NOT NULL AS listed,
       CAST(coalesce(c.n, 0) AS BIGINT) AS bar_rows
FROM bar_objects o FULL OUTER JOIN counts c ON o.object_key = c.source_key"""


def redelivered_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Objects holding bars whose content was delivered more than once."""
    return objects.redelivered_objects(tables.bar_objects(spark, folder),
                                       tables.price_bars(spark, folder))


REDELIVERED_OBJECTS_SQL = """SELECT etag, list_sort(list(object_key)) AS object_keys,
       min(last_modified) AS first_landed, max(last_modified) AS last_landed
FROM bar_objects
WHERE object_key IN (SELECT source_key FROM price_bars)
GROUP BY etag
HAVING count(*) >= 2"""


def ledger_repeated_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger dates recorded more than once, with the first and last stamp."""
    ledger = tables.ingest_ledger(spark, folder)
    grouped = ledger.groupBy("source_data").agg(
        F.count(F.lit(1)).alias("times"),
        F.min(parse_ledger_stamp("datetime_of_processing")).alias("first_stamp"),
        F.max(parse_ledger_stamp("datetime_of_processing")).alias("last_stamp"),
    )
    return grouped.where(F.col("times") >= 2)


_STAMP_SQL = ("coalesce(try_strptime(datetime_of_processing, '%Y-%m-%d %H:%M:%S'), "
              "try_strptime(datetime_of_processing, '%Y-%m-%d %H%M%S'))")

LEDGER_REPEATED_DATES_SQL = f"""SELECT source_data, count(*) AS times,
       min({_STAMP_SQL}) AS first_stamp, max({_STAMP_SQL}) AS last_stamp
FROM ingest_ledger
GROUP BY source_data
HAVING count(*) >= 2"""


def instrument_latest_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the bars into a new instrument dimension: each instrument's latest attributes.

    Upserting the same bars again changes nothing (see the dimension's tests).
    """
    from barflow.operators.dimension import InstrumentDimension

    bars = tables.price_bars(spark, folder)
    dimension = InstrumentDimension(spark, new_workspace(spark, "instruments") + "/instruments")
    dimension.upsert(bars)
    return dimension.attributes()


_RECENCY_ORDER = ", ".join(f'"{c}" DESC NULLS LAST' for c in (
    "Date", "Time", "source_key", "Mnemonic", "SecurityDesc", "SecurityType", "Currency",
    "SecurityID"))

INSTRUMENT_LATEST_ATTRIBUTES_SQL = f"""SELECT ISIN, Mnemonic, SecurityDesc, SecurityType, Currency, SecurityID
FROM price_bars
QUALIFY row_number() OVER (PARTITION BY ISIN ORDER BY {_RECENCY_ORDER}) = 1"""


def instrument_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """A versioned history of instrument attributes, merged in two steps as days arrive.

    The result equals a history built at once from all bars.
    """
    from barflow.operators.dimension import InstrumentHistory

    bars = tables.price_bars(spark, folder)
    split = "2025-04-01"
    history = InstrumentHistory(spark, new_workspace(spark, "instrument-history"))
    history.merge(bars.where(F.col("Date") < split))
    return history.merge(bars.where(F.col("Date") >= split))
