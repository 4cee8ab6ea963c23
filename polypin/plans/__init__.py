"""Batch jobs.

Every job takes ``(spark, database)`` and returns a DataFrame. ``database`` is a directory of
Parquet tables or the name of a catalog database. Jobs that write data also take an ``output``
directory, which defaults to a new subdirectory of the session's shared directory.
"""
