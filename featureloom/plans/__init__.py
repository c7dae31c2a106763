"""Job definitions, organized into one package per domain.

A job is a function that takes ``(spark, data)`` and returns a DataFrame. ``data`` is a directory of
input tables, or a mapping from table names to locations. Jobs that write results also take
``output``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each package's ``sql`` module provides DuckDB reference queries for the jobs with deterministic results.
"""
