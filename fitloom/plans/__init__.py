"""Batch queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Each ``*_sql`` module holds DuckDB reference queries for the matching Spark module; the tests compare their results.
"""
