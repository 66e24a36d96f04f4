"""Predefined queries over a directory of the standard tables; each takes ``(spark, data_dir)``.

Where a query can be expressed in plain SQL, the corresponding ``*_sql`` module holds the DuckDB
equivalent, and the tests compare the two results.
"""
