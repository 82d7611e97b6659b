"""Analytic jobs, one module per business subject.

Each module holds DataFrame-level building blocks (taking DataFrames, returning a
DataFrame) and, for every report, a function of ``(spark, root)`` that reads the raw
tables below ``root`` and returns the report. Constants ending in ``_SQL`` state the same
report in plain SQL over tables named as in ``tessera.sources``; the tests run them in
DuckDB and compare results.
"""
