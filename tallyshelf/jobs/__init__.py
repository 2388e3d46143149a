"""Batch jobs that transform input DataFrames, audit the results and write them to a warehouse."""
