"""Predefined queries over a directory of the service's tables.

Each query is a function of ``(spark, data_dir)`` that wires tables to operators and jobs. Queries
that persist data write to a new directory in the cluster's shared scratch space and return the
stored result. Where a query can be expressed in SQL, the adjacent ``*_SQL`` constant provides an
independent DuckDB reference implementation that the tests compare against.
"""
