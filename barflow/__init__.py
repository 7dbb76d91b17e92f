"""barflow: incremental daily reports over intraday exchange price bars, on Spark.

The library turns one-minute price bars, stored as date-prefixed objects, into one
report row per instrument and trading day (open, close, low, high, volume and the
percent change of the open), publishes each run's report under a run-stamped name
and keeps a ledger of processed days so that every run resumes where the last
one stopped.  Everything is expressed as DataFrame operations so that Catalyst
plans it and the work spreads over the cluster.
"""

from barflow.config import JobConfig, SourceColumns, TargetColumns

__all__ = ["JobConfig", "SourceColumns", "TargetColumns"]
