"""Batch jobs, organized into one package per domain.

Each module contains transformations, which take DataFrames and return a DataFrame, and entry points, which take a
SparkSession and the extract directory. Entry points that persist data also take `warehouse_dir` and write to a new
warehouse if it is omitted. A `.sql` file next to a module holds the equivalent DuckDB query, and the tests compare
the two results.
"""
