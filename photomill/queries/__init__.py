"""Predefined reports and jobs over a directory of tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Intermediate output is written to a
new directory under the cluster's shared checkpoint directory. Queries that can be expressed in
plain SQL have an equivalent DuckDB statement next to them, and tests check that the results match.
"""
