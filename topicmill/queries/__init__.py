"""Predefined queries over a directory of project tables. Each query is a function of ``(spark, data_dir)``.

Queries that write files use a new directory under ``spark.checkpoint.dir``. Where a query can be expressed
in SQL, a constant next to it holds the DuckDB equivalent, and the tests compare the two results.
"""
