"""Predefined queries. Each takes a SparkSession and the directory containing the input tables.

Queries that write use a new directory under ``spark.checkpoint.dir``, then read back and return
their output. Where a result can be expressed in SQL, a constant next to the query holds the DuckDB
reference query that the tests compare it against.
"""
