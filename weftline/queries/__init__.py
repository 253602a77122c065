"""Predefined queries that apply the operators and jobs to a folder of Parquet tables.

Every query takes ``(spark, folder)`` and returns a DataFrame; ``weftline.sources.tables`` describes the
tables. Queries that write data use scratch storage. To persist that data, call the job or model
directly with your own output path.

Where a query can be expressed in SQL, the adjacent ``*_sql`` module provides a straightforward DuckDB
reference implementation. The tests compare the two results.
"""
