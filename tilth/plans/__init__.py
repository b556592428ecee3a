"""Batch jobs.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write tables, reports or
models accept an ``out_dir``, which defaults to a new subdirectory of the shared checkpoint directory.
Each ``*_sql`` module holds the DuckDB reference queries used to test the matching job module.
"""
