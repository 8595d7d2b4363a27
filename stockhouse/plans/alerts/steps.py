"""Individual steps of the low-stock check, for debugging why a row does or does not trigger an alert."""

from pyspark.sql import DataFrame, SparkSession

from stockhouse.dimensions import PRODUCT, WAREHOUSE, with_names
from stockhouse.jobs.low_stock import (
    format_alert_row,
    to_alert_history_rows,
    last_alerts,
    low_stock,
    exclude_already_alerted,
)
from stockhouse.plans.dates import RUN_TIME
from stockhouse.schemas import NAME_COLUMNS
from stockhouse.sources.warehouse import Warehouse, read_table, read_tables


def filter_low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current fact rows below the low-stock threshold."""
    return low_stock(read_table(spark, data_dir, "fct_inventory_history"))


def join_fact_to_dims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every fact row with its product and warehouse names from the dimension tables."""
    tables = read_tables(
        spark, data_dir, "fct_inventory_history", PRODUCT.table, WAREHOUSE.table
    )
    return with_names(*tables).select(*NAME_COLUMNS, "stock_level", "is_current")


def agg_last_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest alert time per product name and warehouse name."""
    return last_alerts(read_table(spark, data_dir, "alert_history"))


def anti_join_alerted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the low-stock rows that are not suppressed by an earlier alert."""
    low_stock_df = low_stock(join_fact_to_dims(spark, data_dir))
    return exclude_already_alerted(
        low_stock_df, read_table(spark, data_dir, "alert_history")
    ).select(*NAME_COLUMNS, "stock_level")


def format_stock_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format an alert message for every low-stock row, including suppressed ones."""
    low_stock_df = low_stock(join_fact_to_dims(spark, data_dir))
    return low_stock_df.select(
        *NAME_COLUMNS, "stock_level", format_alert_row("stock_level").alias("message")
    )


def stamp_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the check would append to the alert history, all with the same run timestamp."""
    return to_alert_history_rows(anti_join_alerted(spark, data_dir), RUN_TIME)


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mute pending alerts by recording them without sending, and return the updated alert history."""
    history_table = Warehouse.temporary(spark, data_dir).table("alert_history")
    history_table.append(
        stamp_load_time(spark, data_dir), f"mute/{RUN_TIME.isoformat()}"
    )
    return history_table.read()
