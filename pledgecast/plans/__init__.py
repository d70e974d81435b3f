"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables in ``schemas.TABLE_SCHEMAS``. Each module has a matching ``*_sql``
module with equivalent DuckDB reference queries, and the tests compare their results.
"""
