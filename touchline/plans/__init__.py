"""Entry points: each takes a Spark session and a ``source`` directory and returns a DataFrame.

Those that accept a ``target`` write their tables there and return the written data. The default is a
new directory under ``spark.checkpoint.dir``. A companion ``<module>_sql`` module holds the equivalent
DuckDB reference queries, whose results the tests compare with Spark's.
"""
