"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Date-dependent queries also take
``today``. Queries that persist their result take ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""
