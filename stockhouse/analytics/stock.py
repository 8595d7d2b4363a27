"""Stock snapshots, valuation, movements, turnover and price changes."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockhouse import change_log
from stockhouse.change_log import LEVEL
from stockhouse.dimensions import (
    PRODUCT,
    WAREHOUSE,
    catalogue,
    current,
    with_natural_keys,
)
from stockhouse.functions.times import micros_between, moment
from stockhouse.operators.daily import DailySnapshotSchedule
from stockhouse.operators.intervals import valid_at
from stockhouse.operators.joins import lookup_join
from stockhouse.operators.timeline import Timeline, following, previous
from stockhouse.schemas import LOW_STOCK_THRESHOLD, NAME_COLUMNS, INVENTORY_KEYS


def stock_snapshot(
    log: DataFrame, products: DataFrame, warehouses: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a point-in-time stock snapshot with the names and prices valid at ``as_of``."""
    as_of_ts = moment(as_of)
    levels = change_log.get_latest_changes(log.filter(F.col("changed_at") <= as_of_ts))
    with_prices = lookup_join(
        levels,
        PRODUCT.newest(
            products.filter(valid_at(as_of_ts)), "product_name", "base_price"
        ),
        [PRODUCT.id],
    )
    enriched = lookup_join(
        with_prices,
        WAREHOUSE.newest(warehouses.filter(valid_at(as_of_ts)), "warehouse_name"),
        [WAREHOUSE.id],
    )
    stock_value = F.col(LEVEL) * F.col("base_price")
    return enriched.select(
        *INVENTORY_KEYS,
        *NAME_COLUMNS,
        F.col(LEVEL).alias("stock_level"),
        "changed_at",
        "base_price",
        stock_value.alias("stock_value")
    )


def daily_positions(
    log: DataFrame,
    schedule: DailySnapshotSchedule,
    threshold: int = LOW_STOCK_THRESHOLD,
) -> DataFrame:
    """Compute units and shortage counts per warehouse at each daily close, forward-filling stock levels."""
    _, changes = change_log.build_change_timeline(
        log, since=schedule.first, next_change=following(F.col("changed_at"))
    )
    level = F.col(LEVEL)
    return schedule.totals(
        schedule.spans(changes, F.col("changed_at"), F.col("next_change")),
        ["warehouse_id"],
        "stock_date",
        products=F.lit(1),
        units=level,
        low_products=level < threshold,
        empty_products=level <= 0,
    )


def stock_valuation(
    fact: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Value current stock at current prices by warehouse and category, with subtotals and a grand total."""
    current_stock = with_natural_keys(
        current(fact).dropna(subset="stock_level"), products, warehouses, "left"
    )
    measures = {
        "stock_rows": F.lit(1),
        "unpriced_rows": F.col("base_price").isNull().cast("int"),
        "units": F.col("stock_level"),
        "stock_value": F.coalesce(F.col("stock_level") * F.col("base_price"), F.lit(0)),
    }
    details = (
        lookup_join(
            current_stock, catalogue(products, "category", "base_price"), ["product_id"]
        )
        .groupBy("warehouse_id", "category")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
    )
    scope = F.get(
        F.lit(["detail", "warehouse", "category", "total"]), F.grouping_id().cast("int")
    )
    totals = details.cube("warehouse_id", "category").agg(
        scope.alias("scope"), *(F.sum(name).alias(name) for name in measures)
    )
    return totals.select("scope", *details.columns)


def daily_movements(log: DataFrame) -> DataFrame:
    """Compute units received and issued per product and day, with a rolling 7-day sum of units issued."""
    _, changes = change_log.build_change_timeline(log)
    daily_totals = changes.groupBy(
        "product_id", F.col("changed_at").cast("date").alias("movement_date")
    ).agg(
        F.count_if("is_first_copy").alias("changes"),
        F.sum(change_log.inflow()).alias("units_in"),
        F.sum(change_log.outflow()).alias("units_out"),
    )
    window_7d = (
        Window.partitionBy("product_id")
        .orderBy(F.unix_date("movement_date"))
        .rangeBetween(-6, 0)
    )
    return daily_totals.withColumn("units_out_7d", F.sum("units_out").over(window_7d))


def turnover(log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Compute time-weighted stock, availability and turnover per product-warehouse pair in ``[start, end)``.

    Negative stock levels are clamped to 0.
    """
    level = F.col(LEVEL)
    clamped_log = change_log.before(log, end).withColumn(
        LEVEL, F.when(level < 0, 0).otherwise(level)
    )
    _, changes = change_log.build_change_timeline(
        clamped_log, since=start, next_change=following(F.col("changed_at"))
    )
    duration_us = micros_between(
        F.greatest("changed_at", moment(start)), F.coalesce("next_change", moment(end))
    )
    return (
        changes.groupBy(*INVENTORY_KEYS)
        .agg(
            (F.sum(level * duration_us.cast("double")) / F.sum(duration_us)).alias(
                "average_level"
            ),
            (
                F.sum(F.when(level > 0, duration_us).otherwise(0)) / F.sum(duration_us)
            ).alias("in_stock_share"),
            F.sum(change_log.outflow()).alias("units_out"),
        )
        .withColumn("turnover", F.try_divide("units_out", "average_level"))
    )


def price_changes(products: DataFrame) -> DataFrame:
    """Return each product version that changed the price, with the time the old price took effect."""
    timeline = Timeline.fit(products, ["product_id"], ["start_date", "pk_id"])
    old_price = F.col("old_price")
    new_price = F.col("base_price")
    repriced = timeline.scan(products, old_price=previous(new_price)).filter(
        ~new_price.eqNullSafe(old_price)
    )
    return (
        timeline.scan(repriced, old_price_since=previous(F.col("start_date")))
        .filter(old_price.isNotNull())
        .select(
            "pk_id",
            "product_id",
            F.col("start_date").alias("changed_at"),
            old_price,
            new_price.alias("new_price"),
            F.try_divide(new_price - old_price, old_price).alias("change_ratio"),
            "old_price_since",
        )
    )
