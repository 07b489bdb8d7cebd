"""Predefined queries over a data directory of named Parquet tables.

Every query is a function of ``(spark, data_dir)``. Queries that write tables also accept an
``output`` directory. If it is omitted, the tables are written to the shared scratch directory and
kept for the lifetime of the application.

Where a query can be expressed in SQL, a constant next to it holds the equivalent DuckDB query,
which the tests use as the reference.
"""
