"""Predefined jobs that run on a directory of input tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write tables also take ``target``, the output
directory, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module holds plain DuckDB SQL reference queries that the tests compare with the corresponding job module.
A query is named after its job. Those with a ``_FIXED_PART`` suffix omit columns that have more than one valid result.
"""
