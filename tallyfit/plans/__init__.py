"""Named queries.

Each query takes a SparkSession and ``sf_dir``, the directory containing the Parquet tables, and
returns a DataFrame. A query module's companion ``*_sql`` module defines the equivalent DuckDB SQL,
which the tests use as a reference.
"""
