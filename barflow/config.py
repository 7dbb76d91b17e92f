"""Column roles and job settings.

The report binds columns by role rather than by literal name, so that a source
with other headers, or a report with other target names, only needs another
configuration.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SourceColumns:
    """Names of the source bar columns, by role, in configured order."""

    isin: str = "ISIN"
    mnemonic: str = "Mnemonic"
    date: str = "Date"
    time: str = "Time"
    start_price: str = "StartPrice"
    end_price: str = "EndPrice"
    min_price: str = "MinPrice"
    max_price: str = "MaxPrice"
    traded_volume: str = "TradedVolume"

    @property
    def ordered(self) -> list[str]:
        """The nine source columns in the order the report reads them."""
        return [
            self.isin,
            self.mnemonic,
            self.date,
            self.time,
            self.start_price,
            self.end_price,
            self.min_price,
            self.max_price,
            self.traded_volume,
        ]

    @property
    def prices(self) -> list[str]:
        return [self.start_price, self.end_price, self.min_price, self.max_price]

    @property
    def texts(self) -> list[str]:
        return [self.isin, self.mnemonic, self.date, self.time]


@dataclass(frozen=True)
class TargetColumns:
    """Names of the report columns, by role, in report order."""

    isin: str = "ISIN"
    date: str = "Date"
    opening_price: str = "opening_price_eur"
    closing_price: str = "closing_price_eur"
    minimum_price: str = "minimum_price_eur"
    maximum_price: str = "maximum_price_eur"
    traded_volume: str = "daily_traded_volume"
    change: str = "change_prev_closing_pct"

    @property
    def ordered(self) -> list[str]:
        return [
            self.isin,
            self.date,
            self.opening_price,
            self.closing_price,
            self.minimum_price,
            self.maximum_price,
            self.traded_volume,
            self.change,
        ]


# Name of the change column in published report files.
PUBLISHED_CHANGE_COLUMN = "change_prev_closing_%"

# Target names of published report files: the report's names, except that the
# change column keeps its historical heading.
PUBLISHED_TARGET = TargetColumns(change=PUBLISHED_CHANGE_COLUMN)


@dataclass(frozen=True)
class JobConfig:
    """Settings of one incremental report job.

    ``first_extract_date`` is the first day the job reports.  ``cutoff`` is
    ``"configured"`` (report from the first date, so a resumed run reports its
    look-back day again) or ``"resume"`` (report from the resume day and do not
    record the look-back day again).
    """

    first_extract_date: str
    report_prefix: str = "report1/daily_report1_"
    report_stamp_format: str = "%Y%m%d_%H%M%S"
    trg_format: str = "parquet"
    ledger_path: str = "meta_file.csv"
    lookback_days: int = 1
    cutoff: str = "configured"
    change_basis: str = "open"
    source: SourceColumns = field(default_factory=SourceColumns)
    target: TargetColumns = field(default_factory=lambda: PUBLISHED_TARGET)

    def __post_init__(self) -> None:
        if self.cutoff not in ("configured", "resume"):
            raise ValueError(f"cutoff must be 'configured' or 'resume', not {self.cutoff!r}")
        if self.change_basis not in ("open", "close"):
            raise ValueError(f"change_basis must be 'open' or 'close', not {self.change_basis!r}")
        if self.lookback_days < 0:
            raise ValueError("lookback_days must not be negative")
