"""Low-stock alerts, sent once per product and warehouse name or as one digest per warehouse."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockhouse.dimensions import current, with_natural_keys, with_names
from stockhouse.functions import messages
from stockhouse.functions.times import moment
from stockhouse.operators.groups import top_per_key
from stockhouse.operators.joins import lookup_join
from stockhouse.schemas import LOW_STOCK_THRESHOLD, NAME_COLUMNS, INVENTORY_KEYS
from stockhouse.sources.outbox import Outbox
from stockhouse.sources.scratch import materialize_with_metrics
from stockhouse.sources.sections import CURRENT
from stockhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MAX_DIGEST_ITEMS = 10


def low_stock(fact: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Return current fact rows with stock below the threshold, including negative levels but not nulls."""
    return current(fact).filter(F.col("stock_level") < threshold)


def last_alerts(history: DataFrame) -> DataFrame:
    """Return the ``last_alert_time`` for each product and warehouse name pair."""
    return history.groupBy(*NAME_COLUMNS).agg(
        F.max("alerted_at").alias("last_alert_time")
    )


def exclude_already_alerted(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Drop rows whose name pair has a timestamped alert of any age. Rows with a null name are never suppressed."""
    return lookup_join(candidates, last_alerts(history), NAME_COLUMNS).filter(
        F.col("last_alert_time").isNull()
    )


def format_alert_row(quantity_col: str) -> Column:
    """Format the alert message from the product name, warehouse name and given quantity column."""
    return messages.format_stock_alert(
        F.col("product_name"), F.col("warehouse_name"), F.col(quantity_col)
    )


def find_alerts(
    fact: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    history: DataFrame,
    threshold: int = LOW_STOCK_THRESHOLD,
) -> DataFrame:
    """Build an alert with a ``message`` for each low-stock fact row whose name pair has no previous alert."""
    pending = exclude_already_alerted(
        with_names(low_stock(fact, threshold), products, warehouses), history
    )
    return pending.select(
        *NAME_COLUMNS,
        "stock_level",
        "last_alert_time",
        format_alert_row("stock_level").alias("message"),
    )


def to_alert_history_rows(alerts: DataFrame, clock: datetime) -> DataFrame:
    """Convert alerts to the ``alert_history`` schema."""
    return alerts.select(
        *NAME_COLUMNS,
        F.col("stock_level").alias("quantity"),
        moment(clock).alias("alerted_at"),
    )


def queue_alerts(
    warehouse: Warehouse, get_alerts: Callable[[], DataFrame], run_key: str
) -> DataFrame | None:
    """Queue a message per ``alert_history`` row from ``get_alerts`` and return the rows, or ``None`` if empty.

    The rows are read back from the outbox, so a restarted run returns exactly what was queued, even if
    stock levels have since changed.
    """
    outbox = Outbox(warehouse)
    if outbox.messages.report(run_key) is None:
        alerts, metrics = materialize_with_metrics(get_alerts(), alerts=F.count("*"))
        log.info("%s: %d low-stock alerts", run_key, metrics["alerts"])
        if not metrics["alerts"]:
            return None
        outbox.post(alerts.withColumn("body", format_alert_row("quantity")), run_key)
    return outbox.messages.written(run_key).select(
        *NAME_COLUMNS, "quantity", "alerted_at"
    )


def record_alerts(warehouse: Warehouse, alerts: DataFrame, run_key: str) -> DataFrame:
    """Queue the alerts, append them to ``alert_history`` and return them. Writes nothing if there are no alerts."""
    queued = queue_alerts(warehouse, lambda: alerts, run_key)
    if queued is None:
        return alerts.limit(0)
    warehouse.table("alert_history").append(queued, run_key)
    return queued


def check_low_stock(
    warehouse: Warehouse, clock: datetime, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Check all current fact rows for low stock, then record and return the new alerts."""
    alerts = find_alerts(
        warehouse.table("fct_inventory_history").read([CURRENT]),
        warehouse.read("dim_products_history"),
        warehouse.read("dim_warehouses"),
        warehouse.read("alert_history"),
        threshold,
    )
    return record_alerts(
        warehouse,
        to_alert_history_rows(alerts, clock),
        f"low_stock/{clock.isoformat()}",
    ).select(
        *NAME_COLUMNS,
        F.col("quantity").alias("stock_level"),
        moment(None).alias("last_alert_time"),
        format_alert_row("quantity").alias("message"),
    )


def send_shortage_digests(
    warehouse: Warehouse,
    clock: datetime,
    threshold: int = LOW_STOCK_THRESHOLD,
    length: int = MAX_DIGEST_ITEMS,
) -> DataFrame:
    """Queue a digest of each warehouse's top shortages, regardless of alert history, and return those shortages."""
    low_stock_rows = low_stock(
        warehouse.table("fct_inventory_history").read([CURRENT]), threshold
    )
    shortages = (
        with_natural_keys(
            low_stock_rows,
            warehouse.read("dim_products_history"),
            warehouse.read("dim_warehouses"),
        )
        .groupBy(*INVENTORY_KEYS)
        .agg(F.min("stock_level").alias("stock_level"))
    )
    counts = shortages.groupBy("warehouse_id").agg(
        F.count("*").alias("low_products"),
        F.count_if(F.col("stock_level") <= 0).alias("empty_products"),
    )
    top_shortages = (
        top_per_key(shortages, ["warehouse_id"], ["stock_level", "product_id"], length)
        .groupBy("warehouse_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "product_id", "stock_level"))
            ).alias("worst")
        )
    )
    lines = F.transform(
        "worst",
        lambda row: F.format_string(
            "%s. %s: %s", row["position"], row["product_id"], row["stock_level"]
        ),
    )
    body = messages.shortage_digest(
        F.col("warehouse_id"), F.col("low_products"), F.col("empty_products"), lines
    )

    outbox = Outbox(warehouse)
    run_key = f"shortage_digest/{clock.isoformat()}"
    outbox.post(
        top_shortages.join(counts, "warehouse_id").withColumn("body", body), run_key
    )
    return outbox.messages.written(run_key).select(
        "warehouse_id", F.inline("worst"), "low_products", "empty_products"
    )
