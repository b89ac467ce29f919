"""Runnable jobs: each reads a shop folder and returns the job's result DataFrame.

Every job is a function ``(spark, source) -> DataFrame`` where ``source`` is a
folder holding the shop tables as ``<name>.parquet``. Parameters that a job
needs (base URL, period, search text) take the defaults in ``defaults``.
"""
