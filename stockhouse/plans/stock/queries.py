"""Stock reports and streaming stock tables."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from stockhouse.analytics import replenishment, shoppers, stock
from stockhouse.dimensions import PRODUCT, WAREHOUSE
from stockhouse.operators.daily import DailySnapshotSchedule
from stockhouse.plans.dates import RUN_TIME, LAST_DAY, LOG_START, NEW_YEAR
from stockhouse.sources.warehouse import Warehouse, read_table, read_tables
from stockhouse.streaming.catalog import STREAMS

_CDC_TABLE = "brz_inventory_cdc"


def stock_snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-end stock snapshot with point-in-time names and prices."""
    return stock.stock_snapshot(
        *read_tables(spark, data_dir, _CDC_TABLE, PRODUCT.table, WAREHOUSE.table),
        NEW_YEAR
    )


def daily_stock_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse's end-of-day stock for every day covered by the CDC log."""
    end_of_day_schedule = DailySnapshotSchedule(
        datetime.combine(LOG_START, time.max), datetime.combine(LAST_DAY, time.max)
    )
    return stock.daily_positions(
        read_table(spark, data_dir, _CDC_TABLE), end_of_day_schedule
    )


def inventory_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value of current stock by warehouse and category."""
    return stock.stock_valuation(
        *read_tables(
            spark, data_dir, "fct_inventory_history", PRODUCT.table, WAREHOUSE.table
        )
    )


def daily_stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units received and issued per product and day."""
    return stock.daily_movements(read_table(spark, data_dir, _CDC_TABLE))


def stock_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month's average stock, availability and turnover per product-warehouse pair."""
    return stock.turnover(read_table(spark, data_dir, _CDC_TABLE), NEW_YEAR, RUN_TIME)


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price change in the product history."""
    return stock.price_changes(read_table(spark, data_dir, PRODUCT.table))


def reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reorder point and days of cover per product-warehouse pair from eight weeks of demand."""
    return replenishment.reorder_points(
        read_table(spark, data_dir, _CDC_TABLE), RUN_TIME
    )


def abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by the value of stock issued and assign ABC classes."""
    return replenishment.abc_classes(
        *read_tables(spark, data_dir, _CDC_TABLE, PRODUCT.table)
    )


def overdue_stock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product-warehouse pairs due for a cycle count; high-value products have shorter count intervals."""
    return replenishment.find_overdue_counts(
        *read_tables(spark, data_dir, "stg_inventory", _CDC_TABLE, PRODUCT.table),
        RUN_TIME
    )


def idle_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock with no outbound movement in four weeks, along with its value."""
    return replenishment.find_idle_stock(
        *read_tables(spark, data_dir, _CDC_TABLE, PRODUCT.table), RUN_TIME
    )


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers that cover shortages with surplus stock from other warehouses."""
    return replenishment.plan_transfers(read_table(spark, data_dir, _CDC_TABLE))


def current_stock_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CDC log and return the latest and minimum stock level per product-warehouse pair."""
    return (
        STREAMS["current-stock"]
        .backfill(Warehouse.temporary(spark), data_dir)
        .read("current_stock")
    )


def stock_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CDC log and return hourly change and low-stock counts per warehouse."""
    return (
        STREAMS["stock-activity"]
        .backfill(Warehouse.temporary(spark), data_dir)
        .read("hourly_stock_activity")
    )


def demand_during_shortage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each product's daily views while it was out of stock or low across all warehouses combined."""
    return shoppers.demand_by_availability(
        *read_tables(spark, data_dir, "product_searches", "brz_inventory_cdc")
    )
