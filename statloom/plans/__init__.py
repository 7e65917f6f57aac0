"""Spark jobs, organised as one module per domain.

Each module contains DataFrame transformations, entry points that run a full job on files, and named
queries that take ``(spark, data_dir)`` and read a directory of Parquet tables. Where a query can be
expressed in plain SQL, the sibling ``*_sql`` module provides a DuckDB reference query, and the tests
compare the two results.
"""
