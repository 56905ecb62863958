"""Predefined queries over a source directory: each takes `(spark, source)` and returns a DataFrame.

Queries that run a job use a temporary warehouse and return the job's output. Each module has a
companion `*_sql` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
