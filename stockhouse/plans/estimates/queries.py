"""Queries that run the sketches and models on the full CDC log and product catalog."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stockhouse.analytics import sketches
from stockhouse.models import categories, demand, segments
from stockhouse.plans.dates import RUN_TIME, LAST_WEEK
from stockhouse.sources.warehouse import Warehouse, read_table

log = logging.getLogger(__name__)

_CDC_TABLE = "brz_inventory_cdc"


def approx_active_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active products per warehouse and week, with totals from the stored sketches."""
    sketch_table = Warehouse.temporary(spark).table("active_product_sketches")
    sketch_table.append(
        sketches.weekly_product_sketches(read_table(spark, data_dir, _CDC_TABLE)),
        RUN_TIME.isoformat(),
    )
    return sketches.estimate_active_products(sketch_table.read())


def approx_stock_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the logged stock levels per warehouse."""
    return sketches.level_quantiles(read_table(spark, data_dir, _CDC_TABLE))


def approx_busiest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 1% of a warehouse's CDC rows."""
    return sketches.find_frequent_products(read_table(spark, data_dir, _CDC_TABLE))


def predict_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely category for each product."""
    return categories.predict_categories(
        read_table(spark, data_dir, "dim_products_history")
    )


def forecast_product_outflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual outflow per product for the last week of the month."""
    forecasts_df = demand.forecast_outflow(
        read_table(spark, data_dir, _CDC_TABLE), LAST_WEEK
    )
    log.info("mean forecast error: %s", demand.forecast_errors(forecasts_df))
    return forecasts_df


def predict_low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return low-stock risk and actual outcome in the month's last week for each well-stocked product-warehouse pair."""
    return demand.low_stock_risk(read_table(spark, data_dir, _CDC_TABLE), LAST_WEEK)


def weekday_demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster high-activity products into up to four segments by day-of-week demand pattern."""
    return segments.weekday_segments(read_table(spark, data_dir, _CDC_TABLE))
