"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a job with file output pass it a new path in the shared directory.
"""
