"""Data-quality reports on feed deliveries and stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockhouse.analytics import feeds, integrity
from stockhouse.dimensions import PRODUCT, WAREHOUSE
from stockhouse.jobs.reconciliation import SOURCE_TABLES
from stockhouse.sources.archive import get_latest_delivery
from stockhouse.sources.feeds import INVENTORY_FEED, PRODUCT_FEED, parse
from stockhouse.sources.warehouse import read_table, read_tables


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile header drift, missing values and cardinality for each column of each delivery."""
    products, inventory = (
        read_table(spark, data_dir, feed.archive).withColumn("feed", F.lit(feed.name))
        for feed in (PRODUCT_FEED, INVENTORY_FEED)
    )
    return feeds.profile_columns(products.union(inventory))


def feed_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stock counts with the same key but conflicting levels within a delivery."""
    return feeds.find_key_conflicts(
        parse(read_table(spark, data_dir, INVENTORY_FEED.archive), INVENTORY_FEED)
    )


def product_feed_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest product delivery with the catalogue before it is loaded."""
    archive, products = read_tables(
        spark, data_dir, PRODUCT_FEED.archive, PRODUCT.table
    )
    return feeds.preview_delivery_changes(
        parse(get_latest_delivery(archive), PRODUCT_FEED), products
    )


def product_history_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose current version differs from their latest staging record."""
    return feeds.find_history_drift(
        *read_tables(spark, data_dir, "stg_products", PRODUCT.table)
    )


def orphan_stock_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys in the stock tables with no matching dimension row."""
    return integrity.find_orphan_keys(*read_tables(spark, data_dir, *SOURCE_TABLES))


def shared_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names used by more than one product or warehouse."""
    products, warehouses = (
        integrity.shared_names(dimension, read_table(spark, data_dir, dimension.table))
        for dimension in (PRODUCT, WAREHOUSE)
    )
    return products.union(warehouses)


def product_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products linked by a shared current or historical name."""
    return integrity.group_products_by_shared_name(
        read_table(spark, data_dir, PRODUCT.table)
    )


def history_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs with an inconsistent SCD2 version sequence in the product, warehouse and user histories."""
    products, warehouses, users = read_tables(
        spark, data_dir, PRODUCT.table, WAREHOUSE.table, "dim_user_history"
    )
    return integrity.audit_histories(
        {
            PRODUCT.label: (products, PRODUCT.id),
            WAREHOUSE.label: (warehouses, WAREHOUSE.id),
            "user": (users, "user_id"),
        }
    )


def change_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize redelivered, invalid and late CDC records per day."""
    return integrity.log_health(read_table(spark, data_dir, "brz_inventory_cdc"))


def stock_level_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CDC stock levels that are outliers for their product-warehouse pair."""
    return integrity.find_level_outliers(
        read_table(spark, data_dir, "brz_inventory_cdc")
    )
