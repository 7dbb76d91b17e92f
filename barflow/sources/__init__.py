"""Reading bars from a source store, and writing tables to a target store.

* :mod:`~barflow.sources.store`: bar stores (a landed bar table, or CSV objects below a root)
  that select objects by the date prefix of their key.
* :mod:`~barflow.sources.csv_objects`: listing CSV objects and reading them aligned by header.
* :mod:`~barflow.sources.sinks`: CSV and Parquet writes and reads, guarded writes, publishing.
"""
