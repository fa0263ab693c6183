"""Predefined jobs over the standard input tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each module has a
``*_sql`` counterpart with reference SQL queries, and the tests compare their results.
"""
