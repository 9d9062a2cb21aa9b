"""Predefined queries over a dataset directory, each a function of `(spark, data_dir)`.

Queries that write tables also accept `out_dir`. If it is set, the tables persist and later calls
resume from them. Otherwise they go to a temporary directory that lasts until the application exits.

The `sql` package provides a DuckDB reference implementation of each exact query for the tests.
"""
