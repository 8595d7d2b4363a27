"""Step-by-step dry runs of the feed loads, for debugging why a delivery does or does not insert an SCD2 version.

Nothing is persisted. Individual steps use the latest delivery's valid records regardless of its validation verdict,
while the end-to-end previews, like the real load, apply changes only if the delivery passes validation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockhouse.dimensions import PRODUCT, WAREHOUSE, current
from stockhouse.functions.columns import alias_columns
from stockhouse.functions.run_keys import delivery_run_key
from stockhouse.jobs import versioning
from stockhouse.operators.changes import (
    CLOSED,
    INSERTED,
    KEPT,
    action_counts,
    expire_keys,
)
from stockhouse.operators.joins import semi_join
from stockhouse.plans.dates import RUN_TIME
from stockhouse.plans.display import with_end_as_text
from stockhouse.sources.archive import get_latest_delivery
from stockhouse.sources.feeds import (
    INVENTORY_FEED,
    LOAD,
    PRODUCT_FEED,
    Feed,
    delivery_checks,
    parse,
)
from stockhouse.sources.scratch import materialize_with_metrics
from stockhouse.sources.sections import CURRENT
from stockhouse.sources.warehouse import Warehouse, read_table


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product history rows and columns used for change detection."""
    history = Warehouse.temporary(spark, data_dir).table(PRODUCT.table)
    return history.read([CURRENT]).select("product_id", "product_name", "base_price")


def batch_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run key of each product delivery."""
    deliveries = (
        read_table(spark, data_dir, PRODUCT_FEED.archive)
        .select("modified_at")
        .distinct()
    )
    return deliveries.withColumn(
        "run_key", delivery_run_key(PRODUCT_FEED.run_key_prefix, F.col("modified_at"))
    )


def filter_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current product versions."""
    return current(_read_products(spark, data_dir))


def first_current_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one current version per product as the baseline for change detection."""
    return versioning.get_baseline_versions(_read_products(spark, data_dir))


def join_batch_to_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming product record to its current name and price in the history."""
    records = _read_valid_records(spark, data_dir, PRODUCT_FEED)
    joined = versioning.join_current_product(records, _read_products(spark, data_dir))
    return joined.select(*records.columns, "known", "old_name", "old_price")


def changed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of new, renamed or repriced products."""
    return versioning.changed_products(
        _read_valid_records(spark, data_dir, PRODUCT_FEED),
        _read_products(spark, data_dir),
    )


def cast_product_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the product records to the history table's column types."""
    return versioning.to_product_versions(
        _read_valid_records(spark, data_dir, PRODUCT_FEED)
    )


def semi_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all existing versions of the changed products."""
    return semi_join(
        _read_products(spark, data_dir), changed_products(spark, data_dir), [PRODUCT.id]
    )


def expire_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product history with the current versions of changed products expired."""
    return expire_keys(
        _read_products(spark, data_dir),
        changed_products(spark, data_dir),
        [PRODUCT.id],
        RUN_TIME,
    )


def scd2_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the product SCD2 merge without surrogate keys, tagging each row as kept, closed or inserted."""
    history = _read_products(spark, data_dir)
    new_versions = versioning.build_new_product_versions(
        _read_loadable_records(spark, data_dir, PRODUCT_FEED), history
    )
    return PRODUCT.advance(history, new_versions, RUN_TIME).drop(PRODUCT.surrogate_key)


def agg_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the product versions that the load would keep, close and insert."""
    counts = action_counts(KEPT, CLOSED, INSERTED)
    return scd2_products(spark, data_dir).agg(*alias_columns(counts))


def project_non_null_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the warehouse ID and name from inventory records with a non-null warehouse ID."""
    return versioning.select_warehouse_columns(
        _read_valid_records(spark, data_dir, INVENTORY_FEED)
    )


def distinct_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct warehouse IDs and names in the delivery."""
    return versioning.delivered_warehouses(
        _read_valid_records(spark, data_dir, INVENTORY_FEED)
    )


def changed_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new or renamed warehouses."""
    history = read_table(spark, data_dir, WAREHOUSE.table)
    return versioning.changed_warehouses(
        _read_valid_records(spark, data_dir, INVENTORY_FEED), history
    )


def scd2_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the warehouse SCD2 merge without surrogate keys, tagging each row as kept, closed or inserted."""
    history = read_table(spark, data_dir, WAREHOUSE.table)
    new_versions = versioning.changed_warehouses(
        _read_loadable_records(spark, data_dir, INVENTORY_FEED), history
    )
    return with_end_as_text(
        WAREHOUSE.advance(history, new_versions, RUN_TIME).drop(WAREHOUSE.surrogate_key)
    )


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PRODUCT.table)


def _parse_latest_delivery(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return parse(get_latest_delivery(read_table(spark, data_dir, feed.archive)), feed)


def _read_valid_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return (
        _parse_latest_delivery(spark, data_dir, feed)
        .filter(F.col("problem").isNull())
        .select("record_id", *feed.columns)
    )


def _read_loadable_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Return all records of the latest delivery if it passes validation, otherwise an empty DataFrame."""
    parsed = _parse_latest_delivery(spark, data_dir, feed).drop("header", "line")
    records, checks = materialize_with_metrics(parsed, **delivery_checks(feed))
    return records.filter(F.lit(checks["verdict"] == LOAD)).select(
        "record_id", *feed.columns
    )
