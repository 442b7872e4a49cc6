"""Predefined queries over a data directory, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``tallymill.sources.tables`` lists the directory's tables. A query that also writes tables takes an ``output``
directory, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``*_sql.py`` with DuckDB reference SQL for the queries that have an exact result.
The tests compare the two implementations.
"""
