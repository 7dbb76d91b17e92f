"""The daily report and the steps it is built from.

A report turns complete one-minute bars into one row per instrument and day:
the day's first and last StartPrice (open and close), its lowest MinPrice and
highest MaxPrice, its summed volume, and the percent change of the open against
the instrument's previous day present.  Prices and the change are rounded to two
decimals, then the report is cut to dates from a cutoff.  The cut comes last, so
that look-back days still feed the change of the first reported day.

Plan shape: the day aggregate is hashed before its shuffle, on numbers of fixed length, so bars
shrink to instrument-days on the map side without being sorted; the previous-day lookup is a window
over those (small) instrument-days, partitioned by instrument.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.config import SourceColumns, TargetColumns
from barflow.functions.missing import is_present
from barflow.functions.numeric import percent_change, round2

DEFAULT_SOURCE = SourceColumns()
DEFAULT_TARGET = TargetColumns()

# Internal names of the day aggregate; the report is renamed to the target names
# only in its final projection, since Spark resolves names case-insensitively.
_OPEN, _CLOSE, _LOW, _HIGH, _VOLUME = "_open", "_close", "_low", "_high", "_volume"
_PREV, _CHANGE = "_prev", "_change"


def source_schema(src: SourceColumns = DEFAULT_SOURCE) -> T.StructType:
    """Types of the nine source columns the report reads."""
    string, double = T.StringType(), T.DoubleType()
    return T.StructType(
        [
            T.StructField(src.isin, string),
            T.StructField(src.mnemonic, string),
            T.StructField(src.date, string),
            T.StructField(src.time, string),
            T.StructField(src.start_price, double),
            T.StructField(src.end_price, double),
            T.StructField(src.min_price, double),
            T.StructField(src.max_price, double),
            T.StructField(src.traded_volume, T.LongType()),
        ]
    )


def report_schema(tgt: TargetColumns = DEFAULT_TARGET) -> T.StructType:
    """Names and types of the report, in report order."""
    double = T.DoubleType()
    return T.StructType(
        [
            T.StructField(tgt.isin, T.StringType()),
            T.StructField(tgt.date, T.StringType()),
            T.StructField(tgt.opening_price, double),
            T.StructField(tgt.closing_price, double),
            T.StructField(tgt.minimum_price, double),
            T.StructField(tgt.maximum_price, double),
            T.StructField(tgt.traded_volume, T.LongType()),
            T.StructField(tgt.change, double),
        ]
    )


def project_columns(bars: DataFrame, src: SourceColumns = DEFAULT_SOURCE,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep the nine configured source columns, in configured order (then ``keep``).

    A configured column the input lacks is an error, never a null column.
    """
    have = set(bars.columns)
    absent = [c for c in src.ordered if c not in have]
    if absent:
        raise ValueError(f"source columns missing from the input: {absent}")
    return bars.select(*[F.col(c) for c in src.ordered], *[F.col(c) for c in keep])


def completeness(bars: DataFrame, src: SourceColumns = DEFAULT_SOURCE) -> Column:
    """True for a complete bar: none of the nine source columns is missing."""
    types = {f.name: f.dataType for f in bars.schema.fields}
    cond = F.lit(True)
    for c in src.ordered:
        cond = cond & is_present(c, types[c])
    return cond


def drop_incomplete_rows(bars: DataFrame, src: SourceColumns = DEFAULT_SOURCE,
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """Project to the nine source columns (then ``keep``) and keep complete bars only.

    Repeated rows stay repeated; zero and inverted prices are kept.
    """
    projected = project_columns(bars, src, keep)
    return projected.where(completeness(projected, src))


def empty_input_report(bars: DataFrame, tgt: TargetColumns = DEFAULT_TARGET) -> DataFrame | None:
    """An empty, typed report when the input has no columns at all, else None.

    A typed input with no rows needs no special case: the report of it is empty.
    """
    if not bars.columns:
        return bars.sparkSession.createDataFrame([], report_schema(tgt))
    return None


def _day_order(src: SourceColumns) -> Column:
    # Bars of a day ordered by (Time, StartPrice): time alone has ties, and the
    # price tie-break makes open and close independent of row order.
    return F.struct(F.col(src.time), F.col(src.start_price))


def _attach_day_price(complete: DataFrame, src: SourceColumns, name: str, first: bool) -> DataFrame:
    # The day's price comes from a partial aggregate (one row per instrument-day)
    # joined back to the bars: no bar is shuffled to compute it, and the small
    # side can be broadcast at run time.  Where it is too large for that, all bars
    # of one instrument-day meet in one join task.
    pick = F.min(_day_order(src)) if first else F.max(_day_order(src))
    days = complete.groupBy(src.isin, src.date).agg(pick[src.start_price].alias(name))
    bars = complete.select(src.isin, src.date, src.time, src.start_price)
    return bars.join(days, [src.isin, src.date], "inner").select(
        src.isin, src.date, src.time, src.start_price, name)


def opening_price(complete: DataFrame, src: SourceColumns = DEFAULT_SOURCE,
                  name: str = "opening_price_eur") -> DataFrame:
    """Attach the day's opening price (StartPrice of the least (Time, StartPrice)) to each bar."""
    return _attach_day_price(complete, src, name, first=True)


def closing_price(complete: DataFrame, src: SourceColumns = DEFAULT_SOURCE,
                  name: str = "closing_price_eur") -> DataFrame:
    """Attach the day's closing price, the StartPrice of the greatest (Time, StartPrice), to each bar."""
    return _attach_day_price(complete, src, name, first=False)


# Prices up to this many units of a ten-thousandth fit into one number with their minute.
_UNITS = 1_000_000_000_000


def _moment(src: SourceColumns) -> Column:
    """A bar's (Time, StartPrice) as one whole number in the same order.

    Null where the time isn't HH:MM or the price has more than four decimals, is negative or
    too large.
    """
    time, price = F.col(src.time), F.col(src.start_price)
    units = F.floor(price * 10_000 + 0.5)
    minute = (F.substring(time, 1, 2).try_cast("bigint") * 100
              + F.substring(time, 4, 2).try_cast("bigint"))
    return F.when((F.length(time) == 5) & time.rlike("^[0-9]{2}:[0-9]{2}$")
                  & price.between(0, _UNITS // 10_000 - 1),
                  F.when(units / 10_000 == price, minute * _UNITS + units))


def _from_moment(moment: str, src: SourceColumns) -> Column:
    minute = F.lpad(F.floor(F.col(moment) / _UNITS).cast("string"), 4, "0")
    return F.when(F.col(moment).isNotNull(), F.struct(
        F.concat(F.substring(minute, 1, 2), F.lit(":"), F.substring(minute, 3, 2)).alias(src.time),
        (F.col(moment) % _UNITS / 10_000).alias(src.start_price)))


def day_parts(complete: DataFrame, src: SourceColumns = DEFAULT_SOURCE,
              scope: tuple[str, ...] = ()) -> DataFrame:
    """Complete bars shrunk to rows that :func:`merge_parts` makes one per instrument-day.

    Open and close are the least and greatest (Time, StartPrice) there.  Most instrument-days have one row already; bars whose time or price
    is no plain number are grouped by these texts.
    """
    own = F.when(F.col("_moment").isNull(), _day_order(src))
    return complete.withColumn("_moment", _moment(src)).groupBy(
        *scope, src.isin, src.date, own.alias("_own")).agg(
        F.min("_moment").alias("_first"), F.max("_moment").alias("_last"),
        F.min(src.min_price).alias(_LOW), F.max(src.max_price).alias(_HIGH),
        F.sum(src.traded_volume).alias(_VOLUME)).select(
        *scope, src.isin, src.date, F.coalesce("_own", _from_moment("_first", src)).alias(_OPEN),
        F.coalesce("_own", _from_moment("_last", src)).alias(_CLOSE), _LOW, _HIGH, _VOLUME)


def merge_parts(parts: DataFrame, keys: tuple[str, ...] = ("ISIN", "Date")) -> DataFrame:
    """One row per instrument-day from the results of :func:`day_parts`, of one or more inputs.

    The rows are dealt out by all keys but the day, so that a look at an instrument's previous
    day needs no further shuffle.
    """
    return parts.repartition(*keys[:-1]).groupBy(*keys).agg(
        F.min(_OPEN).alias(_OPEN), F.max(_CLOSE).alias(_CLOSE), F.min(_LOW).alias(_LOW),
        F.max(_HIGH).alias(_HIGH), F.sum(_VOLUME).alias(_VOLUME))


def _day_aggregate(complete: DataFrame, src: SourceColumns, scope: tuple[str, ...] = ()) -> DataFrame:
    days = merge_parts(day_parts(complete, src, scope), (*scope, src.isin, src.date))
    return days.select(
        *scope, src.isin, src.date, F.col(_OPEN)[src.start_price].alias(_OPEN),
        F.col(_CLOSE)[src.start_price].alias(_CLOSE), _LOW, _HIGH,
        F.col(_VOLUME).cast("bigint").alias(_VOLUME))


def parts_ohlcv(days: DataFrame, tgt: TargetColumns = DEFAULT_TARGET) -> DataFrame:
    """The rows of :func:`daily_ohlcv` from merged day parts."""
    return days.select(
        F.col("ISIN").alias(tgt.isin), F.col("Date").alias(tgt.date),
        F.col(_OPEN)["StartPrice"].alias(tgt.opening_price),
        F.col(_CLOSE)["StartPrice"].alias(tgt.closing_price), F.col(_LOW).alias(tgt.minimum_price),
        F.col(_HIGH).alias(tgt.maximum_price), F.col(_VOLUME).alias(tgt.traded_volume))


def daily_ohlcv(bars: DataFrame, src: SourceColumns = DEFAULT_SOURCE,
                tgt: TargetColumns = DEFAULT_TARGET) -> DataFrame:
    """One unrounded open, close, low, high and volume row per instrument and day.

    ``bars`` are raw bars; incomplete ones are dropped first.
    """
    days = _day_aggregate(drop_incomplete_rows(bars, src), src)
    return days.select(
        F.col(src.isin).alias(tgt.isin),
        F.col(src.date).alias(tgt.date),
        F.col(_OPEN).alias(tgt.opening_price),
        F.col(_CLOSE).alias(tgt.closing_price),
        F.col(_LOW).alias(tgt.minimum_price),
        F.col(_HIGH).alias(tgt.maximum_price),
        F.col(_VOLUME).alias(tgt.traded_volume),
    )


def _with_previous(days: DataFrame, key: str, order: str, value: str,
                   scope: tuple[str, ...] = ()) -> DataFrame:
    # The previous row of the same instrument, however far back; the window only
    # sees aggregated periods, so its partitions stay small even for a hot key.
    w = Window.partitionBy(*scope, key).orderBy(order)
    return days.withColumn(_PREV, F.lag(value).over(w))


def previous_day_price(bars: DataFrame, src: SourceColumns = DEFAULT_SOURCE) -> DataFrame:
    """Per instrument-day, the unrounded open and the previous day's open."""
    days = _with_previous(_day_aggregate(drop_incomplete_rows(bars, src), src),
                          src.isin, src.date, _OPEN)
    return days.select(
        src.isin, src.date,
        F.col(_OPEN).alias("opening_price_eur"),
        F.col(_PREV).alias("prev_opening_price"),
    )


def percent_change_report(bars: DataFrame, src: SourceColumns = DEFAULT_SOURCE) -> DataFrame:
    """Per instrument-day, the unrounded percent change of the open against the previous open."""
    days = _with_previous(_day_aggregate(drop_incomplete_rows(bars, src), src),
                          src.isin, src.date, _OPEN)
    return days.select(
        src.isin, src.date,
        percent_change(F.col(_OPEN), F.col(_PREV)).alias("change_prev_closing_pct"),
    )


def _uncut_report(bars: DataFrame, src: SourceColumns, change_basis: str,
                  scope: tuple[str, ...] = ()) -> DataFrame:
    if change_basis not in ("open", "close"):
        raise ValueError(f"change_basis must be 'open' or 'close', not {change_basis!r}")
    days = _day_aggregate(drop_incomplete_rows(bars, src, scope), src, scope)
    basis = _OPEN if change_basis == "open" else _CLOSE
    days = _with_previous(days, src.isin, src.date, basis, scope)
    return days.withColumn(_CHANGE, percent_change(F.col(_OPEN), F.col(_PREV)))


def _rounded(days: DataFrame, src: SourceColumns, scope: tuple[str, ...] = ()) -> DataFrame:
    return days.select(
        *scope, src.isin, src.date,
        round2(_OPEN).alias(_OPEN), round2(_CLOSE).alias(_CLOSE),
        round2(_LOW).alias(_LOW), round2(_HIGH).alias(_HIGH),
        F.col(_VOLUME), round2(_CHANGE).alias(_CHANGE),
    )


def _shape(days: DataFrame, src: SourceColumns, tgt: TargetColumns,
           scope: tuple[str, ...] = ()) -> DataFrame:
    return days.select(
        *scope,
        F.col(src.isin).alias(tgt.isin),
        F.col(src.date).alias(tgt.date),
        F.col(_OPEN).alias(tgt.opening_price),
        F.col(_CLOSE).alias(tgt.closing_price),
        F.col(_LOW).alias(tgt.minimum_price),
        F.col(_HIGH).alias(tgt.maximum_price),
        F.col(_VOLUME).alias(tgt.traded_volume),
        F.col(_CHANGE).alias(tgt.change),
    )


def report_from_days(days: DataFrame, cutoff: str | None = None,
                     src: SourceColumns = DEFAULT_SOURCE, tgt: TargetColumns = DEFAULT_TARGET) -> DataFrame:
    """The daily report of day aggregates kept elsewhere (for example by a stream).

    ``days`` holds one row per (ISIN, Date) with the unrounded ``opening_price_eur``,
    ``closing_price_eur``, ``minimum_price_eur``, ``maximum_price_eur`` and
    ``daily_traded_volume`` of :func:`daily_ohlcv`.
    """
    base = days.select(
        F.col(src.isin), F.col(src.date),
        F.col("opening_price_eur").alias(_OPEN), F.col("closing_price_eur").alias(_CLOSE),
        F.col("minimum_price_eur").alias(_LOW), F.col("maximum_price_eur").alias(_HIGH),
        F.col("daily_traded_volume").alias(_VOLUME),
    )
    base = _with_previous(base, src.isin, src.date, _OPEN)
    base = base.withColumn(_CHANGE, percent_change(F.col(_OPEN), F.col(_PREV)))
    report = _rounded(base, src)
    if cutoff is not None:
        report = report.where(F.col(src.date) >= F.lit(cutoff))
    return _shape(report, src, tgt)


def round_measures(bars: DataFrame, src: SourceColumns = DEFAULT_SOURCE,
                   tgt: TargetColumns = DEFAULT_TARGET) -> DataFrame:
    """The uncut daily report with every price and the change rounded."""
    return _shape(_rounded(_uncut_report(bars, src, "open"), src), src, tgt)


def daily_report(bars: DataFrame, cutoff: str | None = None,
                 src: SourceColumns = DEFAULT_SOURCE, tgt: TargetColumns = DEFAULT_TARGET,
                 change_basis: str = "open", scope: tuple[str, ...] = ()) -> DataFrame:
    """The daily report of raw bars, cut to dates on or after ``cutoff`` (text order).

    The cutoff filter sits above the window, so days before the cutoff still
    provide the previous price of the first kept day.  ``change_basis="close"``
    measures the change against the previous day's close instead of its open.

    ``scope`` names input columns that split the bars into independent reports
    (for example several runs' windows computed in one job); they lead the
    output, and no change looks across scopes.
    """
    empty = empty_input_report(bars, tgt)
    if empty is not None:
        return empty
    report = _rounded(_uncut_report(bars, src, change_basis, scope), src, scope)
    if cutoff is not None:
        report = report.where(F.col(src.date) >= F.lit(cutoff))
    return _shape(report, src, tgt, scope)


def filter_from_date(report: DataFrame, cutoff: str, date_col: str = "Date") -> DataFrame:
    """Keep report rows dated on or after ``cutoff`` (compared as text)."""
    return report.where(F.col(date_col) >= F.lit(cutoff))


def ordered_report(report: DataFrame, tgt: TargetColumns = DEFAULT_TARGET) -> DataFrame:
    """The report in ascending (instrument, date) order, for delivery."""
    return report.orderBy(F.col(tgt.isin).asc(), F.col(tgt.date).asc())


def shape_report_columns(report: DataFrame, tgt: TargetColumns,
                         current: TargetColumns = DEFAULT_TARGET) -> DataFrame:
    """Rename and order report columns from ``current`` names to ``tgt`` names."""
    return report.select(
        *[F.col(a).alias(b) for a, b in zip(current.ordered, tgt.ordered)]
    )
