"""Predefined queries over a directory of price tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Where a DuckDB equivalent
exists, it is defined next to the query in a constant ending in ``_SQL``, and the tests compare the
two. Queries that write output do so under the session's shared checkpoint directory.
"""
