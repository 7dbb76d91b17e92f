"""Shared fragments of the DuckDB statements that state what the jobs return.

They are composed into the ``*_SQL`` constants that sit beside each job.
"""

from __future__ import annotations

from barflow.functions.missing import MISSING_TOKENS

TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def text_present(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} NOT IN ({TOKENS}))"


def price_present(col: str) -> str:
    return f"({col} IS NOT NULL AND NOT isnan({col}))"


COMPLETE_CONDITION = " AND ".join(
    [text_present(c) for c in ('ISIN', 'Mnemonic', '"Date"', '"Time"')]
    + [price_present(c) for c in ("StartPrice", "EndPrice", "MinPrice", "MaxPrice")]
    + ["TradedVolume IS NOT NULL"]
)


def complete_bars(source: str = "price_bars") -> str:
    """CTE ``complete``: the nine source columns of complete bars."""
    return f"""complete AS (
  SELECT ISIN, Mnemonic, "Date", "Time", StartPrice, EndPrice, MinPrice, MaxPrice, TradedVolume
  FROM {source}
  WHERE {COMPLETE_CONDITION}
)"""


DAILY_CTE = """daily AS (
  SELECT ISIN, "Date",
         first(StartPrice ORDER BY "Time", StartPrice) AS o,
         last(StartPrice ORDER BY "Time", StartPrice) AS c,
         min(MinPrice) AS lo, max(MaxPrice) AS hi,
         CAST(sum(TradedVolume) AS BIGINT) AS v
  FROM complete
  GROUP BY ISIN, "Date"
)"""


def r2(x: str) -> str:
    """Round half to even at two decimals, keeping infinities and mapping -0.0 to 0.0."""
    return f"(CASE WHEN isinf({x}) THEN {x} ELSE round_even(({x}) * 100, 0) / 100 + 0.0 END)"


def pct(cur: str, prev: str) -> str:
    return (
        f"(CASE WHEN {prev} IS NULL THEN NULL "
        f"WHEN {prev} = 0 THEN (CASE WHEN {cur} > 0 THEN 'inf'::DOUBLE "
        f"WHEN {cur} < 0 THEN '-inf'::DOUBLE ELSE NULL END) "
        f"ELSE (({cur} - {prev}) / {prev}) * 100 END)"
    )


def daily_report(source: str = "price_bars", cutoff: str | None = "2024-10-01",
                 basis: str = "o") -> str:
    """A full daily-report statement over ``source``."""
    where = f"""WHERE "Date" >= '{cutoff}'""" if cutoff else ""
    return f"""WITH {complete_bars(source)},
{DAILY_CTE},
lagged AS (
  SELECT *, lag({basis}) OVER (PARTITION BY ISIN ORDER BY "Date") AS p FROM daily
)
SELECT ISIN, "Date",
       {r2('o')} AS opening_price_eur,
       {r2('c')} AS closing_price_eur,
       {r2('lo')} AS minimum_price_eur,
       {r2('hi')} AS maximum_price_eur,
       v AS daily_traded_volume,
       {r2(pct('o', 'p'))} AS change_prev_closing_pct
FROM lagged
{where}"""
