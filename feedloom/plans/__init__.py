"""Batch jobs, organized into one package per subject area.

Each package's modules take DataFrames or a `Warehouse`. Its `queries` module exposes them as functions
of `(spark, data_dir)` that read a dataset directory, and its `sql` directory contains the equivalent
DuckDB SQL, which the tests use as the reference implementation.
"""
