"""SCD2 change detection for the product and warehouse dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockhouse.dimensions import current
from stockhouse.operators.groups import first_per_key
from stockhouse.operators.joins import lookup_join


def get_baseline_versions(history: DataFrame) -> DataFrame:
    """Return each product's earliest current version, the baseline for change detection."""
    return first_per_key(
        current(history), ["product_id"], ["start_date", "product_name", "base_price"]
    )


def join_current_product(records: DataFrame, history: DataFrame) -> DataFrame:
    """Drop records with a null product id and add ``known``, ``old_name`` and ``old_price`` from the history."""
    baseline = get_baseline_versions(history).select(
        "product_id",
        F.lit(True).alias("known"),
        F.col("product_name").alias("old_name"),
        F.col("base_price").alias("old_price"),
    )
    return lookup_join(
        records.dropna(subset="product_id"), baseline, ["product_id"]
    ).fillna({"known": False})


def changed_products(records: DataFrame, history: DataFrame) -> DataFrame:
    """Return the records of new, renamed or repriced products. Brand and category changes are not tracked."""
    is_unchanged = F.col("product_name").eqNullSafe(F.col("old_name")) & F.col(
        "base_price"
    ).eqNullSafe(F.col("old_price"))
    return (
        join_current_product(records, history)
        .filter(~(F.col("known") & is_unchanged))
        .select(*records.columns)
    )


def to_product_versions(records: DataFrame) -> DataFrame:
    """Select the product history attributes, truncating the price to an integer."""
    return records.select(
        "product_id",
        "product_name",
        "category",
        "brand",
        F.col("base_price").cast("bigint"),
    )


def build_new_product_versions(records: DataFrame, history: DataFrame) -> DataFrame:
    """Build the product versions to insert for a batch of incoming records.

    Every changed record becomes a current version, so a product that appears twice can end up with two.
    A fractional price never equals the truncated stored price, so it adds a version on every load.
    """
    return to_product_versions(changed_products(records, history))


def select_warehouse_columns(records: DataFrame) -> DataFrame:
    """Select the warehouse id and name from inventory records, dropping null ids."""
    return records.select("warehouse_id", "warehouse_name").dropna(
        subset="warehouse_id"
    )


def delivered_warehouses(records: DataFrame) -> DataFrame:
    """Return the distinct warehouse id and name pairs in the inventory records."""
    return select_warehouse_columns(records).distinct()


def changed_warehouses(records: DataFrame, history: DataFrame) -> DataFrame:
    """Return each incoming warehouse once if it is new, otherwise once per current version with a different name.

    A null name on either side counts as a change.
    """
    current_names = current(history).select(
        "warehouse_id", F.col("warehouse_name").alias("old_name")
    )
    is_unchanged = F.coalesce(
        F.col("warehouse_name") == F.col("old_name"), F.lit(False)
    )
    return (
        lookup_join(delivered_warehouses(records), current_names, ["warehouse_id"])
        .filter(~is_unchanged)
        .drop("old_name")
    )
