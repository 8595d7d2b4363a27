"""Predefined queries: functions ``(spark, data_dir) -> DataFrame`` over a directory of ``NAME.parquet`` tables.

Each runs a job or report with the dates of the January 2024 close. Queries that modify tables use a
temporary warehouse, so ``data_dir`` is never written to. If a query has a SQL equivalent, it is
stored alongside as ``NAME.sql``.
"""
