"""Predefined queries over a data directory. Each takes (spark, data_dir) and returns a DataFrame.

Queries that write tables use a new directory under `spark.checkpoint.dir`. The `*_sql` modules
contain the equivalent DuckDB SQL, which the tests use as a reference.
"""
