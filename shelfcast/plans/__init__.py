"""Batch jobs.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that
write output also take ``output_dir``, which defaults to a new scratch directory. Each job module's
companion ``*_sql`` module defines equivalent DuckDB queries that the tests use as a reference.
"""
