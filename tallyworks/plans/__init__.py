"""Batch jobs, organized into one package per domain.

Each package's modules operate on DataFrames and paths. Its `queries` module runs them on the
tables in a data directory, and its `sql` directory defines the expected results in plain SQL.
"""
