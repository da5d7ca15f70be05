"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that persist data write to a new directory under ``spark.checkpoint.dir``. To control the output path, call
the underlying job in :mod:`branchvoice.plans` or :mod:`branchvoice.streaming`. If a query can be expressed in SQL, a
``<NAME>_SQL`` constant next to it holds the DuckDB equivalent, and the tests compare the two results.
"""
