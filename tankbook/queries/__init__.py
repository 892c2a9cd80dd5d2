"""Entry points for every job and report, each called as ``query(spark, data)``.

``data`` is a directory of tables, or a ``Books`` instance for tables stored elsewhere.

Queries that write tables use a temporary warehouse and read their results back from it. To persist
the tables, run the same job from ``tankbook.plans`` or the command line against your own warehouse.

Where a result can be expressed in SQL, the matching ``_sql`` module has a DuckDB reference query,
and the tests compare the two.
"""
