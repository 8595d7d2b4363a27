"""Low-stock episodes, suppressed alerts and alert latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockhouse import change_log
from stockhouse.change_log import LEVEL
from stockhouse.dimensions import PRODUCT, WAREHOUSE, current
from stockhouse.functions.times import seconds_between
from stockhouse.jobs.low_stock import last_alerts
from stockhouse.operators.groups import find_streaks
from stockhouse.operators.intervals import lookup_version_at
from stockhouse.operators.joins import as_of_join, lookup_join
from stockhouse.schemas import LOW_STOCK_THRESHOLD, NAME_COLUMNS, INVENTORY_KEYS
from stockhouse.sources.scratch import materialize

CHECK_INTERVAL_SECONDS = 60


def find_shortage_episodes(
    log: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return each period in which a product-warehouse pair stayed below the threshold, with its recovery time."""
    timeline, changes = change_log.build_change_timeline(log)
    is_low = F.col(LEVEL) < threshold
    was_low = F.col("previous_level") < threshold
    return find_streaks(
        timeline,
        changes.filter("is_first_copy"),
        is_low,
        was_low,
        min_level=F.min(LEVEL),
    ).select(
        F.col("cdc_id").alias("first_cdc_id"),
        *INVENTORY_KEYS,
        F.col("changed_at").alias("started_at"),
        F.col("broken_at").alias("ended_at"),
        seconds_between(F.col("changed_at"), F.col("broken_at")).alias(
            "duration_seconds"
        ),
        F.col("length").alias("changes"),
        "min_level",
    )


def find_suppressed_alerts(
    log: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    alert_history: DataFrame,
    threshold: int = LOW_STOCK_THRESHOLD,
) -> DataFrame:
    """Return currently low product-warehouse pairs suppressed by an alert that predates their last healthy level."""
    last_healthy_at = F.max(F.when(F.col(LEVEL) >= threshold, F.col("changed_at")))
    low_stock = change_log.get_latest_changes(
        log, last_healthy_at=last_healthy_at
    ).filter(F.col(LEVEL) < threshold)
    for dimension, versions in ((WAREHOUSE, warehouses), (PRODUCT, products)):
        low_stock = lookup_join(
            low_stock,
            dimension.newest(current(versions), dimension.name),
            [dimension.id],
            "inner",
        )
    return (
        lookup_join(low_stock, last_alerts(alert_history), NAME_COLUMNS, "inner")
        .filter(F.col("last_healthy_at") > F.col("last_alert_time"))
        .select(
            *INVENTORY_KEYS,
            *NAME_COLUMNS,
            F.col(LEVEL).alias("stock_level"),
            "last_alert_time",
            "last_healthy_at",
        )
    )


def alert_latency(
    log: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    alert_history: DataFrame,
    threshold: int = LOW_STOCK_THRESHOLD,
) -> DataFrame:
    """Compute the delay between each product-warehouse pair's first shortage and its next alert.

    Alerts are joined on the product and warehouse names that were valid when the shortage began.
    """
    first_shortages = (
        change_log.filter_valid_changes(log)
        .filter(F.col(LEVEL) < threshold)
        .groupBy(*INVENTORY_KEYS)
        .agg(F.min("changed_at").alias("first_low_at"))
    )
    for dimension, versions in ((WAREHOUSE, warehouses), (PRODUCT, products)):
        name_lookup = versions.withColumn(
            "version", F.struct(dimension.surrogate_key, dimension.name)
        )
        first_shortages = lookup_version_at(
            first_shortages, name_lookup, dimension.id, "first_low_at", "version"
        ).select(*first_shortages.columns, f"version.{dimension.name}")
    alerts = alert_history.select(
        *NAME_COLUMNS, F.col("alerted_at").alias("first_alert_at")
    ).dropna()
    with_alerts = as_of_join(
        materialize(first_shortages),
        alerts,
        NAME_COLUMNS,
        "first_low_at",
        "first_alert_at",
        "first_alert_at",
        forward=True,
    )

    delay = seconds_between(F.col("first_low_at"), F.col("first_alert_at"))
    outcome = (
        F.when(
            F.col("product_name").isNull() | F.col("warehouse_name").isNull(), "unnamed"
        )
        .when(delay.isNull(), "no_alert")
        .when(delay <= CHECK_INTERVAL_SECONDS, "on_time")
        .otherwise("late")
    )
    return with_alerts.select(
        *INVENTORY_KEYS,
        "first_low_at",
        "first_alert_at",
        delay.alias("delay_seconds"),
        outcome.alias("outcome"),
    )
