"""The daily name-based reconciliation and its more precise ID-based variants."""

from pyspark.sql import DataFrame, SparkSession

from stockhouse.analytics import agreement
from stockhouse.jobs.reconciliation import (
    SOURCE_TABLES,
    reconcile,
    score_warehouses,
    send_digest,
    aggregate_level_counts,
)
from stockhouse.operators.daily import DailySnapshotSchedule
from stockhouse.plans.dates import RUN_TIME, LAST_DAY, NEW_YEAR
from stockhouse.sources.scratch import materialize
from stockhouse.sources.warehouse import Warehouse, read_tables
from stockhouse.streaming.catalog import STREAMS
from stockhouse.streaming.count_checks import flush_pending_counts

# The business day closes at 19:00 Bangkok time.
CLOSING_HOUR_UTC = 12


def reconcile_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join staging, CDC and fact stock levels on product and warehouse name, with a status flag per row."""
    return reconcile(Warehouse.temporary(spark, data_dir)).rows()


def reconcile_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily digest's ten discrepancies, with its summary counts and message."""
    return send_digest(Warehouse.temporary(spark, data_dir), RUN_TIME)


def reconcile_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse's daily reconciliation score."""
    return score_warehouses(
        materialize(
            aggregate_level_counts(*read_tables(spark, data_dir, *SOURCE_TABLES))
        )
    )


def reconcile_latest_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock level from each source, one row per product ID and warehouse ID."""
    return agreement.reconcile_latest_levels(
        *read_tables(spark, data_dir, *SOURCE_TABLES)
    )


def discrepancy_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify why each inventory key's latest count or fact level differs from CDC, and whether it needs review."""
    return agreement.classify_discrepancies(
        *read_tables(spark, data_dir, *SOURCE_TABLES)
    )


def reconcile_daily_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CDC log with the fact table per warehouse at each daily close of the month."""
    close_schedule = DailySnapshotSchedule(
        NEW_YEAR.replace(hour=CLOSING_HOUR_UTC), LAST_DAY.replace(hour=CLOSING_HOUR_UTC)
    )
    table_names = [
        "brz_inventory_cdc",
        "fct_inventory_history",
        "dim_products_history",
        "dim_warehouses",
    ]
    return agreement.daily_close(
        *read_tables(spark, data_dir, *table_names), close_schedule
    )


def stock_check_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stock count with the CDC stock level as of the count time."""
    return agreement.count_variance(
        *read_tables(spark, data_dir, "stg_inventory", "brz_inventory_cdc")
    )


def live_count_check_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming stock count to the CDC events from the preceding hour."""
    warehouse = STREAMS["count-checks"].backfill(Warehouse.temporary(spark), data_dir)
    flush_pending_counts(warehouse)
    return warehouse.read("count_checks")
