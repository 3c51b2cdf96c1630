"""Predefined queries that take `(spark, data_dir)` and read the chain's raw tables.

Queries that persist data write to a new lake in scratch storage and return the data read back.
Where a result can be expressed in SQL, a `..._SQL` constant next to the query holds the DuckDB
equivalent, using views named after the raw tables. The tests check that both results match.
"""
