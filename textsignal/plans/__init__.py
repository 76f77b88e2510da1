"""Predefined queries over a directory of input tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
output also take an ``output_dir``, which defaults to a new directory in shared storage. The
``*_sql`` modules contain equivalent DuckDB SQL, which the tests use as a reference.
"""
