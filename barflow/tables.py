"""Loading the stored tables of a dataset folder.

A dataset folder holds one Parquet table per name: ``price_bars`` (bars as read
from the source objects, each with its ``source_key``), ``bar_objects`` (the
object listing), ``ingest_ledger`` (the processed-dates ledger) and ``job_runs``
(scheduled runs of the report job).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BAR_COLUMNS = [
    "ISIN", "Mnemonic", "SecurityDesc", "SecurityType", "Currency", "SecurityID",
    "Date", "Time", "StartPrice", "MaxPrice", "MinPrice", "EndPrice",
    "TradedVolume", "NumberOfTrades", "source_key",
]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` of a dataset folder."""
    return spark.read.parquet(table_path(folder, name))


def price_bars(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "price_bars")


def bar_objects(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "bar_objects")


def ingest_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "ingest_ledger")


def job_runs(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "job_runs")
