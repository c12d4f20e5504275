"""Predefined queries over a data directory. Each is a function taking ``(spark, data_dir)``.

The directory contains the five Parquet tables listed in :mod:`corkboard.plans.inputs`. Queries that
wrap a job run it in a scratch directory and return the output written there; to persist the
output, call the job directly.

Where a result can be specified exactly, a matching ``NAME_SQL`` constant holds a DuckDB reference
query. It is written for clarity rather than scale, and the tests compare the two results.
"""
