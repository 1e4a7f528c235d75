"""Predefined queries over a folder of Parquet tables.

Every query is a function of ``(spark, data_dir)``. Where the result can be expressed in plain SQL, an accompanying
``*_SQL`` constant provides a brute-force DuckDB reference query, and the tests compare the two. Queries
that write files put them in a new folder under ``spark.checkpoint.dir``.
"""
