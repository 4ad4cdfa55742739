"""Predefined queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries that write data use a new storage root under the session's shared directory and return the
stored result. Where a query can be expressed in plain SQL, its module defines the DuckDB reference
statement as ``<NAME>_SQL``, and the tests assert that both return the same rows.
"""
