"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries compose operators, models and jobs with the default settings. Any output is written to a new
workspace under the session's shared directory. Queries expressible in plain SQL have a reference
implementation of the same name in `sql/`, which the tests run in DuckDB as an independent check.
"""
