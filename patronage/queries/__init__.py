"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. The ``*_sql`` modules provide
equivalent DuckDB SQL, which the tests use as the reference for each query's results.
"""
