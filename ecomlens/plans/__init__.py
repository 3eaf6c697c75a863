"""Queries over the shop's tables: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the tables as ``{name}.parquet``. Query modules keep their
reference SQL (DuckDB dialect, tables as views under their own names) as
top-level constants beside the code it checks.
"""
