"""Batch jobs over the declared tables.

Every job is a function ``job(spark, data_dir)`` that returns a DataFrame. Jobs that also write
output take ``out_dir``, which defaults to a new subdirectory of the session's shared directory.
Each ``*_sql`` module holds the DuckDB reference queries used to test the corresponding job module.
"""
