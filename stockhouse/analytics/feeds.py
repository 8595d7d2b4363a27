"""Reports that profile feed deliveries and preview the effect of loading them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockhouse.dimensions import catalogue
from stockhouse.functions.cells import cell_text
from stockhouse.operators.groups import last_per_key
from stockhouse.schemas import PRODUCT_ATTRIBUTES
from stockhouse.sources.feeds import INVENTORY_FEED, header_names, with_parsed_cells


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Profile presence, missing values and cardinality per delivery and column. Requires a ``feed`` column.

    Columns from all of a feed's headers are included, so dropped columns are visible. Malformed
    records are skipped, and values are compared as strings.
    """
    delivery_keys = ["feed", "modified_at"]
    column_keys = ["feed", "modified_at", "column_name"]
    cells_df = (
        with_parsed_cells(raw_df)
        .dropna(subset="cells")
        .select(*delivery_keys, F.inline(F.arrays_zip("names", "cells")))
    )
    stats_df = (
        cells_df.groupBy(
            *delivery_keys,
            F.col("names").alias("column_name"),
            cell_text(F.col("cells")).alias("text"),
        )
        .count()
        .groupBy(*column_keys)
        .agg(
            F.sum("count").alias("cells"),
            F.sum(F.when(F.col("text").isNotNull(), F.col("count"))).alias("filled"),
            F.count("text").alias("distinct_values"),
            F.max(F.length("text")).alias("max_length"),
        )
    )
    headers_df = (
        raw_df.select(*delivery_keys, "header")
        .distinct()
        .withColumn("names", header_names())
    )
    feed_columns_df = headers_df.select(
        "feed", F.explode("names").alias("column_name")
    ).distinct()
    record_count = F.max("cells").over(Window.partitionBy(*delivery_keys))
    return (
        headers_df.join(feed_columns_df, "feed")
        .join(stats_df, column_keys, "left")
        .fillna(0, ["cells", "filled", "distinct_values"])
        .select(
            *column_keys,
            F.array_contains("names", F.col("column_name")).alias("in_header"),
            record_count.alias("records"),
            (record_count - F.col("filled")).alias("missing"),
            "distinct_values",
            "max_length",
        )
    )


def find_key_conflicts(counts_df: DataFrame) -> DataFrame:
    """Find keys with conflicting stock levels within a parsed inventory delivery. Loading keeps the last record."""
    group_keys = ["modified_at", *INVENTORY_FEED.keys]
    levels_df = (
        counts_df.dropna(subset=group_keys)
        .groupBy(*group_keys, "stock_level")
        .agg(
            F.count("*").alias("records"),
            F.min("record_id").alias("first_id"),
            F.max("record_id").alias("last_id"),
        )
    )
    return (
        levels_df.groupBy(*group_keys)
        .agg(
            F.sum("records").alias("records"),
            F.count("*").alias("distinct_levels"),
            F.min_by("stock_level", "first_id").alias("first_level"),
            F.max_by("stock_level", "last_id").alias("last_level"),
            F.max("last_id").alias("winning_record_id"),
        )
        .filter(F.col("distinct_levels") > 1)
    )


def _join_current_catalogue(
    incoming_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Full-join each product's incoming attributes (``new``) to its current version (``old``); either may be null."""
    attributes = F.struct(*PRODUCT_ATTRIBUTES)
    current_df = catalogue(products_df, *PRODUCT_ATTRIBUTES).select(
        "product_id", attributes.alias("old")
    )
    return incoming_df.select("product_id", attributes.alias("new")).join(
        current_df, "product_id", "full"
    )


def _attribute_changed(attribute: str) -> Column:
    return ~F.col("new")[attribute].eqNullSafe(F.col("old")[attribute])


def preview_delivery_changes(
    delivery_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Classify how each product's last record in a parsed delivery differs from the catalogue."""
    latest_df = last_per_key(
        delivery_df.dropna(subset="product_id"),
        ["product_id"],
        ["record_id", *PRODUCT_ATTRIBUTES],
    )
    change_type = (
        F.when(F.col("old").isNull(), "new")
        .when(F.col("new").isNull(), "absent")
        .when(
            _attribute_changed("product_name") & _attribute_changed("base_price"),
            "renamed_and_repriced",
        )
        .when(_attribute_changed("product_name"), "renamed")
        .when(_attribute_changed("base_price"), "repriced")
        .when(_attribute_changed("brand") | _attribute_changed("category"), "untracked")
        .otherwise("unchanged")
    )
    return _join_current_catalogue(latest_df, products_df).select(
        "product_id",
        change_type.alias("change"),
        F.col("old.product_name").alias("old_name"),
        F.col("new.product_name").alias("new_name"),
        F.col("old.base_price").alias("old_price"),
        F.col("new.base_price").alias("new_price"),
    )


def find_history_drift(staging_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Find products whose latest staging record differs from their current version, with a flag per attribute."""
    latest_df = last_per_key(
        staging_df.dropna(subset=["product_id", "update_at"]),
        ["product_id"],
        ["update_at", *PRODUCT_ATTRIBUTES],
    )
    diff_flags = {
        "name_differs": _attribute_changed("product_name"),
        "category_differs": _attribute_changed("category"),
        "brand_differs": _attribute_changed("brand"),
        "price_differs": _attribute_changed("base_price"),
    }
    status = (
        F.when(F.col("old").isNull(), "not_current")
        .when(F.col("new").isNull(), "not_staged")
        .when(F.greatest(*diff_flags.values()), "differs")
    )
    drift_df = (
        _join_current_catalogue(latest_df, products_df)
        .withColumn("status", status)
        .dropna(subset="status")
    )
    return drift_df.select(
        "product_id",
        "status",
        *(
            F.when(F.col("status") == "differs", flag).alias(name)
            for name, flag in diff_flags.items()
        ),
    )
