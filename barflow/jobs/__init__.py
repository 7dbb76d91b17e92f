"""Runnable jobs over a dataset folder: each takes ``(spark, folder)`` and returns a DataFrame.

Next to each job whose result SQL can state exactly, a ``*_SQL`` constant holds
that statement in DuckDB's dialect, over views named after the stored tables; the
tests compare the job with it.
"""
