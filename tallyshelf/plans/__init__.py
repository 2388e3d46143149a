"""Predefined queries. Each takes a SparkSession and the raw data directory, and returns a DataFrame.

A query with an `output_dir` parameter runs a job: it audits its tables, writes them there (scratch space by
default) and reads back the main table. The `sql` directory contains the reference SQL for the queries.
"""
