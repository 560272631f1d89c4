"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries that persist output write it to a new directory under ``spark.checkpoint.dir``; call the
functions in :mod:`ratingloom.jobs` and :mod:`ratingloom.streaming` to choose the location.
The ``*_sql`` modules define equivalent DuckDB SQL queries, and the tests compare the results.
"""
