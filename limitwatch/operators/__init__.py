"""Reports implemented as DataFrame transformations.

Each report `name` has a `run_name(spark, data_dir)` entry point that reads its input tables from a
directory. Reports expressible in plain SQL have an equivalent DuckDB query in `sql/name.sql`.
"""
