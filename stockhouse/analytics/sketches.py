"""Approximate aggregations over the full change log using mergeable sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockhouse.change_log import LEVEL
from stockhouse.functions.times import week_start
from stockhouse.schemas import LOW_STOCK_THRESHOLD, INVENTORY_KEYS

# 2 ** 14 registers give a standard error of 0.8% and use at most 16 KB per sketch.
SKETCH_BITS = 14
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def weekly_product_sketches(log: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the products with logged changes, per warehouse and week."""
    return (
        log.dropna(subset=INVENTORY_KEYS)
        .groupBy("warehouse_id", week_start(F.col("changed_at")).alias("week_start"))
        .agg(
            F.count("*").alias("log_rows"),
            F.hll_sketch_agg(F.xxhash64("product_id"), SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_active_products(sketches: DataFrame) -> DataFrame:
    """Estimate distinct product counts per warehouse and week, per warehouse, per week and overall."""
    scope = F.get(
        F.lit(["detail", "warehouse", "week", "total"]), F.grouping_id().cast("int")
    )
    return (
        sketches.cube("warehouse_id", "week_start")
        .agg(
            scope.alias("scope"),
            F.sum("log_rows").alias("log_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("products"),
        )
        .select("scope", "warehouse_id", "week_start", "log_rows", "products")
    )


def level_quantiles(
    log: DataFrame, threshold: int = LOW_STOCK_THRESHOLD, rank_error: float = 0.001
) -> DataFrame:
    """Summarize logged stock levels per warehouse with exact counts, min and max, and approximate quantiles."""
    changes = log.select("cdc_id", "warehouse_id", LEVEL).dropna().distinct()
    quantiles = F.percentile_approx(
        LEVEL, list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return changes.groupBy("warehouse_id").agg(
        F.count("*").alias("changes"),
        F.count_if(F.col(LEVEL) < threshold).alias("low_changes"),
        F.min(LEVEL).alias("min_level"),
        F.max(LEVEL).alias("max_level"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_frequent_products(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every product with at least ``min_share`` of a warehouse's rows, and none with under half of that.

    A frequent-items sketch with ``n`` counters has an error of at most ``3.5 / n`` of the rows. It is sized
    for an error of ``min_share / 4``, and the filter threshold is the midpoint of the two bounds.
    """
    num_counters = math.ceil(3.5 * 4 / min_share)
    num_candidates = math.ceil(2 / min_share)
    top_k = F.call_function(
        "approx_top_k", F.col("product_id"), F.lit(num_candidates), F.lit(num_counters)
    )
    return (
        log.dropna(subset=INVENTORY_KEYS)
        .groupBy("warehouse_id")
        .agg(top_k.alias("top"), F.count("*").alias("warehouse_rows"))
        .select(
            "warehouse_id",
            F.inline("top").alias("product_id", "estimated_rows"),
            "warehouse_rows",
        )
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("warehouse_rows"))
    )
