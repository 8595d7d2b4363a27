"""Replenishment reports: reorder points, cycle count priorities, idle stock and warehouse transfers."""

import math
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockhouse import change_log
from stockhouse.change_log import LEVEL
from stockhouse.dimensions import catalogue
from stockhouse.functions.times import moment
from stockhouse.operators.joins import lookup_join
from stockhouse.operators.timeline import (
    Timeline,
    following,
    latest,
    running_sum,
    total,
)
from stockhouse.schemas import LOW_STOCK_THRESHOLD, INVENTORY_KEYS, RESTOCKED_THRESHOLD
from stockhouse.sources.scratch import materialize

# ABC class cutoffs: exclusive upper bounds on the cumulative percentage of value from higher-ranked products.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95

# Maximum number of days between stock counts for each ABC class.
COUNT_INTERVAL_DAYS = {"A": 14, "B": 30, "C": 60}


def reorder_points(
    cdc_df: DataFrame,
    as_of: datetime,
    lookback_days: int = 56,
    lead_days: int = 7,
    safety_factor: float = 1.65,
) -> DataFrame:
    """Compute each product-warehouse pair's reorder point and days of cover from recent daily outflow at ``as_of``."""
    window_start = as_of - timedelta(days=lookback_days)
    _, changes_df = change_log.build_change_timeline(
        change_log.before(cdc_df, as_of),
        since=window_start,
        next_change=following(F.col("cdc_id")),
    )
    in_window = F.col("changed_at") >= moment(window_start)
    daily_df = changes_df.groupBy(
        *INVENTORY_KEYS, F.col("changed_at").cast("date")
    ).agg(
        F.sum(F.when(in_window, change_log.outflow())).alias("units"),
        F.max(F.when(F.col("next_change").isNull(), F.col(LEVEL))).alias("stock_level"),
    )
    # Missing days count as 0: add the between-group sum of squares (missing vs. active days) to that within active days.
    active_days = F.count("units")
    sum_of_squares = (
        active_days * F.var_pop("units")
        + F.avg("units") ** 2
        * active_days
        * (lookback_days - active_days)
        / lookback_days
    )
    demand_df = daily_df.groupBy(*INVENTORY_KEYS).agg(
        F.max("stock_level").alias("stock_level"),
        F.coalesce(F.sum("units") / lookback_days, F.lit(0.0)).alias("daily_mean"),
        F.coalesce(F.sqrt(sum_of_squares / (lookback_days - 1)), F.lit(0.0)).alias(
            "daily_stddev"
        ),
    )
    safety_stock = safety_factor * F.col("daily_stddev") * math.sqrt(lead_days)
    return demand_df.withColumns(
        {
            "reorder_point": lead_days * F.col("daily_mean") + safety_stock,
            "days_of_cover": F.try_divide(
                F.greatest("stock_level", F.lit(0)), "daily_mean"
            ),
        }
    )


def abc_classes(cdc_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Rank all catalogue products with a positive issued stock value by that value and assign ABC classes."""
    _, changes_df = change_log.build_change_timeline(cdc_df)
    outflow_df = changes_df.groupBy("product_id").agg(
        F.sum(change_log.outflow()).alias("units")
    )
    issued_value_df = outflow_df.join(
        catalogue(products_df, "base_price"), "product_id"
    ).select("product_id", (F.col("units") * F.col("base_price")).alias("issued_value"))
    eligible_df = materialize(
        issued_value_df.filter(F.col("issued_value") > 0)
    ).withColumn("descending", -F.col("issued_value"))
    issued_value = F.col("issued_value").cast("decimal(20, 0)")
    ranked_df = Timeline.fit(eligible_df, [], ["descending", "product_id"]).scan(
        eligible_df,
        position=running_sum(F.lit(1)),
        so_far=running_sum(issued_value),
        overall=total(issued_value),
    )
    scaled_prior_value = (F.col("so_far") - issued_value) * 100
    total_value = F.col("overall")
    abc_class = (
        F.when(scaled_prior_value < total_value * CLASS_A_PERCENT, "A")
        .when(scaled_prior_value < total_value * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked_df.select(
        "product_id",
        "issued_value",
        "position",
        (F.col("so_far").cast("double") / total_value.cast("double")).alias(
            "cumulative_share"
        ),
        abc_class.alias("abc_class"),
    )


def find_overdue_counts(
    staging_df: DataFrame,
    cdc_df: DataFrame,
    products_df: DataFrame,
    as_of: datetime,
    interval_days: Mapping[str, int] = COUNT_INTERVAL_DAYS,
) -> DataFrame:
    """The logged pairs that were never counted, or longer ago than their product's class allows.

    Products that issued nothing of value are in class C.
    """
    cdc_df = change_log.before(cdc_df, as_of)
    last_counts_df = (
        staging_df.filter(
            F.col("stock_level").isNotNull()
            & (F.col("last_stock_check") <= moment(as_of))
        )
        .groupBy(*INVENTORY_KEYS)
        .agg(F.max("last_stock_check").alias("last_counted_at"))
    )
    inventory_df = (
        change_log.filter_valid_changes(cdc_df)
        .select(*INVENTORY_KEYS)
        .distinct()
        .join(last_counts_df, INVENTORY_KEYS, "left")
    )
    classified_df = lookup_join(
        inventory_df,
        abc_classes(cdc_df, products_df).select("product_id", "abc_class"),
        ["product_id"],
    )
    allowed_days = F.map_from_arrays(
        F.lit(list(interval_days)), F.lit(list(interval_days.values()))
    )[F.col("abc_class")]
    return (
        classified_df.fillna({"abc_class": "C"})
        .withColumn(
            "due_at", F.col("last_counted_at") + F.make_dt_interval(allowed_days)
        )
        .filter(F.col("due_at").isNull() | (F.col("due_at") < moment(as_of)))
        .select(*INVENTORY_KEYS, "abc_class", "last_counted_at", "due_at")
    )


def find_idle_stock(
    cdc_df: DataFrame, products_df: DataFrame, as_of: datetime, lookback_days: int = 28
) -> DataFrame:
    """Find product-warehouse pairs with stock on hand but no outflow in the ``lookback_days`` before ``as_of``.

    Stock is valued at the current price. Pairs first logged within the window are excluded as too new.
    """
    window_start = as_of - timedelta(days=lookback_days)
    _, changes_df = change_log.build_change_timeline(
        change_log.before(cdc_df, as_of), since=window_start
    )
    # With no outflow, the maximum stock level is also the latest.
    inventory_df = changes_df.groupBy(*INVENTORY_KEYS).agg(
        F.max(LEVEL).alias("stock_level"),
        F.sum(change_log.inflow()).alias("units_in"),
        (
            (F.min("changed_at") < moment(window_start))
            & (F.max(change_log.outflow()) == 0)
        ).alias("is_idle"),
    )
    idle_df = lookup_join(
        inventory_df.filter("is_idle AND stock_level > 0"),
        catalogue(products_df, "base_price"),
        ["product_id"],
    )
    stock_value = F.col("stock_level") * F.col("base_price")
    return idle_df.select(
        *INVENTORY_KEYS, "stock_level", "units_in", stock_value.alias("stock_value")
    )


def plan_transfers(
    cdc_df: DataFrame,
    threshold: int = LOW_STOCK_THRESHOLD,
    reserve_level: int = RESTOCKED_THRESHOLD,
) -> DataFrame:
    """Plan transfers that raise low stock to ``threshold`` from warehouses with more than ``reserve_level`` units.

    Each product's shortfalls and surpluses are separately sorted largest first and mapped to cumulative-sum ranges.
    Each shortfall-surplus overlap becomes a transfer, which avoids a cross join of sources and destinations.
    """
    level = F.col(LEVEL)
    has_surplus = F.col("gives")
    units = F.col("units")
    imbalance = F.when(level < threshold, threshold - level).when(
        level > reserve_level, level - reserve_level
    )
    imbalances_df = materialize(
        change_log.get_latest_changes(cdc_df)
        .select(
            *INVENTORY_KEYS,
            (level > reserve_level).alias("gives"),
            imbalance.alias("units")
        )
        .dropna()
    ).withColumn("descending", -units)
    timeline = Timeline.fit(
        imbalances_df, ["product_id", "gives"], ["descending", "warehouse_id"]
    )
    ranges_df = timeline.scan(imbalances_df, end=running_sum(units)).select(
        *INVENTORY_KEYS, has_surplus, "end", (F.col("end") - units).alias("start")
    )

    warehouse_range = F.struct("warehouse_id", "end")
    overlaps_df = timeline.refit(ranges_df, ["product_id"], ["start", "gives"]).scan(
        ranges_df,
        donor=latest(F.when(has_surplus, warehouse_range)),
        receiver=latest(F.when(~has_surplus, warehouse_range)),
    )
    quantity = F.least("donor.end", "receiver.end") - F.col("start")
    return (
        overlaps_df.dropna(subset=["donor", "receiver"])
        .filter(quantity > 0)
        .select(
            "product_id",
            F.col("donor.warehouse_id").alias("from_warehouse_id"),
            F.col("receiver.warehouse_id").alias("to_warehouse_id"),
            quantity.alias("quantity"),
        )
    )
