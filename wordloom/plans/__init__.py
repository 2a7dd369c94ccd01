"""Predefined queries over a warehouse folder; see ``wordloom.sources.warehouse`` for its tables.

Each query is a function of ``(spark, data_dir)`` that applies operators and jobs to those tables.
Where the result can be expressed in SQL, a constant next to the function defines a DuckDB reference
query, and the tests check the function's output against it.
"""
