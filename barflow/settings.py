"""Running the job from a configuration file alone.

The file is YAML with three sections: where the objects and reports lie, what the source's
columns are called and which role each plays, and how the report is named and written.  Every
source and target setting must be there, and no other, so that a misspelt one fails the run
before anything is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from barflow.config import JobConfig, SourceColumns, TargetColumns
from barflow.plans.job import RunResult, run_incremental
from barflow.sources.store import FileBarSource

# Settings that name a column, with the role of that column in the bars.
SOURCE_ROLES = {"src_col_isin": "isin", "src_col_date": "date", "src_col_time": "time",
                "src_col_start_price": "start_price", "src_col_min_price": "min_price",
                "src_col_max_price": "max_price", "src_col_traded_vol": "traded_volume"}
# Columns without a setting of their own: the others of src_columns, in this order.
OTHER_ROLES = ("mnemonic", "end_price")
# Settings that name a column of the report, with its role there.
TARGET_ROLES = {"trg_col_isin": "isin", "trg_col_date": "date", "trg_col_op_price": "opening_price",
                "trg_col_clos_price": "closing_price", "trg_col_min_price": "minimum_price",
                "trg_col_max_price": "maximum_price", "trg_col_daily_trad_vol": "traded_volume",
                "trg_col_ch_prev_clos": "change"}
SECTIONS = {"source_config": {"src_first_extract_date", "src_columns", *SOURCE_ROLES},
            "target_config": {"trg_key", "trg_key_date_format", "trg_format", *TARGET_ROLES}}
STORES = ("s3_bucket_name_src", "s3_bucket_name_trg", "meta_key")


class WrongSettings(ValueError):
    """A configuration file with absent, unknown or contradictory settings."""


def _root(name: str) -> str:
    """A bucket's address; anything with a slash is taken as the address itself."""
    return name if "/" in name else f"s3a://{name}"


def parse_settings(text: str) -> tuple[JobConfig, dict[str, str], str, str]:
    """The job's configuration, the feed's column names by bar column, and both stores' roots."""
    import yaml  # only needed by runs from a file

    given = yaml.safe_load(text) or {}
    for section, names in SECTIONS.items():
        own = set(given.get(section) or {})
        if own != names:
            raise WrongSettings(f"{section}: absent {sorted(names - own)}, "
                                f"unknown {sorted(own - names)}")
    stores = given.get("s3") or {}
    if absent := [name for name in STORES if not stores.get(name)]:
        raise WrongSettings(f"s3: absent {absent}")
    source, target = given["source_config"], given["target_config"]
    roles = {role: source[name] for name, role in SOURCE_ROLES.items()}
    others = [c for c in source["src_columns"] if c not in roles.values()]
    if len(others) != len(OTHER_ROLES) or not set(roles.values()) <= set(source["src_columns"]):
        raise WrongSettings("src_columns must list the seven columns with a role and two others")
    roles |= dict(zip(OTHER_ROLES, others))
    standard = SourceColumns()
    renamed = {name: getattr(standard, role) for role, name in roles.items()}
    config = JobConfig(
        first_extract_date=str(source["src_first_extract_date"]), report_prefix=target["trg_key"],
        report_stamp_format=target["trg_key_date_format"], trg_format=target["trg_format"],
        ledger_path=stores["meta_key"],
        target=TargetColumns(**{role: target[name] for name, role in TARGET_ROLES.items()}))
    return config, renamed, _root(stores["s3_bucket_name_src"]), _root(stores["s3_bucket_name_trg"])


def run_from_file(spark: SparkSession, path: str, as_of: str, run_ts: dt.datetime) -> RunResult:
    """One run of the job as the file at ``path``, in any store, says."""
    text = spark.read.text(path, wholetext=True).first()[0]
    config, renamed, source, target = parse_settings(text)
    return run_incremental(spark, FileBarSource(spark, source, renamed=renamed), target, config,
                           as_of, run_ts)
