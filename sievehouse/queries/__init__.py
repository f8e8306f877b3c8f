"""Predefined jobs and reports. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the CRM's raw history and control tables as ``<name>.parquet``. Stateful jobs
create a new warehouse in the cluster's shared directory. Jobs that demonstrate incremental
processing replay the summer of 2026 using each row's extraction timestamp.

Each module has a companion ``*_sql`` module with equivalent DuckDB queries, used by the tests.
"""
