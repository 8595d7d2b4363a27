"""Batch and streaming variants of the low-stock check, and reports on alert coverage."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stockhouse.analytics import shortages
from stockhouse.jobs.low_stock import (
    check_low_stock,
    find_alerts,
    send_shortage_digests,
)
from stockhouse.plans.dates import RUN_TIME
from stockhouse.sources.warehouse import Warehouse, read_table, read_tables
from stockhouse.streaming.catalog import STREAMS

_DIMENSION_AND_ALERT_TABLES = [
    "dim_products_history",
    "dim_warehouses",
    "alert_history",
]


def low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending alerts without recording them."""
    return find_alerts(
        *read_tables(
            spark, data_dir, "fct_inventory_history", *_DIMENSION_AND_ALERT_TABLES
        )
    )


def low_stock_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the low-stock check once and return the alerts it queues and records."""
    return check_low_stock(Warehouse.temporary(spark, data_dir), RUN_TIME)


def alert_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert history after two checks a minute apart. The second only re-alerts rows with missing names."""
    warehouse = Warehouse.temporary(spark, data_dir)
    for run_time in (RUN_TIME, RUN_TIME + timedelta(minutes=1)):
        check_low_stock(warehouse, run_time)
    return warehouse.read("alert_history")


def low_stock_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten worst shortages per warehouse, as sent in its digest message."""
    return send_shortage_digests(Warehouse.temporary(spark, data_dir), RUN_TIME)


def stock_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts the stream raises each minute as fact rows arrive."""
    warehouse = STREAMS["stock-alerts"].backfill(
        Warehouse.temporary(spark, data_dir), data_dir
    )
    output_only_warehouse = Warehouse(spark, warehouse.location)
    return output_only_warehouse.read("alert_history")


def rearming_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per shortage in the CDC stream, suppressing repeats until the product-warehouse pair is restocked."""
    warehouse = STREAMS["shortage-alerts"].backfill(
        Warehouse.temporary(spark), data_dir
    )
    return warehouse.read("shortage_alerts").drop("restocked", "is_current")


def low_stock_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every continuous low-stock period for each product-warehouse pair."""
    return shortages.find_shortage_episodes(
        read_table(spark, data_dir, "brz_inventory_cdc")
    )


def suppressed_low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new shortages that are suppressed by an earlier alert."""
    return shortages.find_suppressed_alerts(
        *read_tables(spark, data_dir, "brz_inventory_cdc", *_DIMENSION_AND_ALERT_TABLES)
    )


def alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each product-warehouse pair's first shortage triggered an alert, and with what latency."""
    return shortages.alert_latency(
        *read_tables(spark, data_dir, "brz_inventory_cdc", *_DIMENSION_AND_ALERT_TABLES)
    )
