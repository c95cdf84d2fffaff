"""Column expressions composed of Spark's built-in functions. Arguments are column names or SQL expressions.

Each expression is built as a single SQL string, so it takes one JVM call instead of dozens.
"""
