"""Whole jobs: each reads a folder of raw tables and returns (or writes) a result.

Every job is a function ``(spark, root) -> DataFrame``.  SQL constants named
``*_SQL`` beside a job state the same result in plain SQL over the raw tables
(registered as views under their table names); the test suite runs them in
DuckDB and compares.
"""
