"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, sf_dir)`` and returns a DataFrame. Queries that write output use a new
directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB SQL, which
the tests use as a reference.
"""
