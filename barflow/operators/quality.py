"""Data-quality checks over raw bars.

These run over the whole bar table.  Row-level checks are plain projections and
filters; checks that compare rows (repeats, conflicting attributes) group on the
compared columns, with partial aggregation before the shuffle so that only
distinct combinations travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.config import SourceColumns
from barflow.functions.missing import is_missing
from barflow.operators.report import DEFAULT_SOURCE, completeness

MISSING_COLUMNS = "missing_columns"
VIOLATIONS = "violations"

# Descriptive attributes of an instrument, in report order.
ATTRIBUTES = ("Mnemonic", "SecurityDesc", "SecurityType", "Currency", "SecurityID")


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def missing_columns(bars: DataFrame, src: SourceColumns = DEFAULT_SOURCE) -> Column:
    """The source columns of a bar that are missing, in configured order."""
    types = {f.name: f.dataType for f in bars.schema.fields}
    return F.array_compact(
        F.array(*[F.when(is_missing(c, types[c]), F.lit(c)) for c in src.ordered])
    )


def quarantine_incomplete_bars(bars: DataFrame, src: SourceColumns = DEFAULT_SOURCE) -> DataFrame:
    """Every bar the report drops, all columns kept, with the columns that made it incomplete."""
    return bars.where(~completeness(bars, src)).withColumn(
        MISSING_COLUMNS, missing_columns(bars, src)
    )


def split_complete(bars: DataFrame, src: SourceColumns = DEFAULT_SOURCE) -> tuple[DataFrame, DataFrame]:
    """(complete bars, quarantined bars): together they give back the input."""
    return bars.where(completeness(bars, src)), quarantine_incomplete_bars(bars, src)


def price_sanity_violations(bars: DataFrame, src: SourceColumns = DEFAULT_SOURCE) -> DataFrame:
    """Bars whose prices contradict each other or are not positive.

    Null and NaN prices take part in no check.  ``violations`` lists, in this
    order, ``min_above_max``, ``start_outside_range``, ``end_outside_range`` and
    ``non_positive_price`` where they hold.
    """
    lo, hi = src.min_price, src.max_price

    def outside(c: str) -> Column:
        below = _present(c) & _present(lo) & (F.col(c) < F.col(lo))
        above = _present(c) & _present(hi) & (F.col(c) > F.col(hi))
        return below | above

    non_positive = F.lit(False)
    for c in src.prices:
        non_positive = non_positive | (_present(c) & (F.col(c) <= 0.0))
    checks = [
        ("min_above_max", _present(lo) & _present(hi) & (F.col(lo) > F.col(hi))),
        ("start_outside_range", outside(src.start_price)),
        ("end_outside_range", outside(src.end_price)),
        ("non_positive_price", non_positive),
    ]
    flagged = bars.withColumn(
        VIOLATIONS, F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    )
    return flagged.where(F.size(VIOLATIONS) > 0)


def late_bars(bars: DataFrame, date_col: str = "Date", key_col: str = "source_key") -> DataFrame:
    """Bars filed under another day's object than their own trading day."""
    return bars.withColumn("key_date", F.substring(F.col(key_col), 1, 10)).where(
        ~F.col(date_col).eqNullSafe(F.col("key_date"))
    )


# Bits, 64 to a row, in which repeated hashes leave a mark: about 50 MB when all rows are in use.
MARK_ROWS = 1 << 20


def _repeated(rows: DataFrame, cols: list[str]) -> DataFrame:
    """The rows that are equal to another one in ``cols``, and few others.

    Only a 64-bit hash of each row is shuffled to find them.  Each repeated hash sets one of a
    fixed number of bits, and a row whose bit isn't set stays where it was read.  The others
    stream past the repeated hashes of their partition, so they are neither sorted nor written
    to disk for it.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*cols))
    several = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    row, bit = F.pmod("_hash", F.lit(MARK_ROWS)), F.shiftrightunsigned("_hash", 58).cast("int")
    marks = several.groupBy(row.alias("_row")).agg(F.bit_or(F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits"))
    marked = hashed.join(F.broadcast(marks), (row == F.col("_row")) & (
        F.call_function("getbit", F.col("_bits"), bit) == 1), "left_semi")
    return marked.join(several.select("_hash").hint("shuffle_hash"), "_hash", "left_semi").drop(
        "_hash")


def bar_quality_by_date(bars: DataFrame, src: SourceColumns = DEFAULT_SOURCE) -> DataFrame:
    """Per Date: all bars, complete and incomplete ones, exact repeats, zero-price and inverted bars.

    The counts combine before their shuffle; exact repeats are counted among the rows whose
    hashes repeat.
    """
    complete = completeness(bars, src)
    zero = F.lit(False)
    for c in src.prices:
        zero = zero | (F.col(c) == 0.0)
    inverted = _present(src.min_price) & _present(src.max_price) & (
        F.col(src.min_price) > F.col(src.max_price)
    )
    counts = bars.groupBy(src.date).agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(complete).alias("complete_bars"),
        F.count_if(~complete).alias("incomplete_bars"),
        F.count_if(complete & zero).alias("zero_price_bars"),
        F.count_if(inverted).alias("inverted_bars"),
    )
    groups = _repeated(bars, bars.columns).groupBy(*bars.columns).agg(
        (F.count(F.lit(1)) - 1).alias("_again"))
    repeats = groups.groupBy(F.col(src.date).alias("_date")).agg(
        F.sum("_again").alias("repeated_rows"))
    return counts.join(repeats, F.col(src.date).eqNullSafe(F.col("_date")), "left").select(
        src.date, "bars", "complete_bars", "incomplete_bars",
        F.coalesce("repeated_rows", F.lit(0)).alias("repeated_rows"), "zero_price_bars",
        "inverted_bars")


def duplicate_bars(bars: DataFrame, key_col: str = "source_key") -> DataFrame:
    """Bars occurring more than once (every column but the object key equal).

    ``copies`` counts the rows of a group and ``keys`` lists its distinct object
    keys, ascending.  Nulls equal nulls and NaN equals NaN, as in any Spark
    grouping.
    """
    value_cols = [c for c in bars.columns if c != key_col]
    return _repeated(bars, value_cols).groupBy(*value_cols).agg(
        F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_set(key_col)).alias("keys"),
    ).where(F.col("copies") > 1)


def instrument_attribute_conflicts(bars: DataFrame, isin_col: str = "ISIN",
                                   attributes=ATTRIBUTES) -> DataFrame:
    """(ISIN, attribute) pairs whose values disagree across the instrument's bars.

    Nulls and missing tokens are ignored; text is trimmed, case kept; numbers
    compare as decimal text.  ``attribute_values`` lists the distinct values
    ascending.
    """
    types = {f.name: f.dataType for f in bars.schema.fields}
    # One scan: each bar becomes one (attribute, value) row per attribute.
    pairs = F.array(*[
        F.struct(F.lit(name).alias("attribute"),
                 F.when(~is_missing(name, types[name]), F.regexp_replace(F.col(name).cast("string"), r"^\s+|\s+$", ""))
                 .alias("_value"))
        for name in attributes
    ])
    long_form = bars.select(F.col(isin_col), F.inline(pairs))
    # Distinct values per (ISIN, attribute) combine on the map side, so a hot
    # instrument sends only its few distinct values through the shuffle.
    values = long_form.where(F.col("_value").isNotNull()).distinct()
    grouped = values.groupBy(isin_col, "attribute").agg(
        F.array_sort(F.collect_list("_value")).alias("attribute_values")
    )
    return grouped.where(F.size("attribute_values") >= 2)
