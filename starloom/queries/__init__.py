"""Predefined queries over a directory of source tables stored as <name>.parquet.

Each query is a function that takes (spark, data_dir) and returns a DataFrame. Queries that run a job write to a new
directory under spark.checkpoint.dir and read the output back. A matching <NAME>_SQL constant holds the equivalent
DuckDB SQL, and the tests check that both produce the same result.
"""
