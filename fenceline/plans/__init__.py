"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write output use a new workspace under `spark.checkpoint.dir` and return the data read back from it. Each
module has a companion `_sql` module that defines the exact expected results in DuckDB SQL for the tests.
"""
