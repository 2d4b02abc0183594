"""Spark jobs for an online shop: catalog import, search, order intake,
order lifecycle replay, account and access audits, and sales reports.

Every job is a function from DataFrames to DataFrames built on Spark SQL and
Structured Streaming; thin ``*_job(spark, tables_dir)`` wrappers read the
stored Parquet tables from ``tables_dir`` and return the lazy result.
"""
