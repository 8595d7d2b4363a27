"""Synchronization of the product search index with the product history."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockhouse.functions.text import search_text
from stockhouse.functions.times import moment
from stockhouse.operators.changes import INSERTED, UPDATED, action_counts, upsert_by_key
from stockhouse.sources.scratch import materialize_with_metrics
from stockhouse.sources.sections import CURRENT
from stockhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def with_search_text(versions: DataFrame) -> DataFrame:
    """Add a ``search_text`` column to product versions."""
    return versions.withColumn(
        "search_text",
        search_text(F.col("product_name"), F.col("brand"), F.col("category")),
    )


def sync_search_index(
    warehouse: Warehouse,
    clock: datetime,
    versions: DataFrame | None = None,
    set_conflicts_aside: bool = False,
) -> dict:
    """Upsert the search text for ``versions`` (default: current versions), timestamped with ``clock``.

    Products with multiple versions are ambiguous and are recorded in ``search_conflicts``. Any conflict
    fails the sync and leaves the index unchanged, unless ``set_conflicts_aside`` is set to skip those products.
    Returns a report with the ``ok`` flag and the ``rows_synced`` and ``conflicts`` counts.
    """
    run_key = f"search_sync/{clock.isoformat()}"
    index = warehouse.table("product_search_index")
    if existing_report := index.report(run_key):
        return existing_report
    if versions is None:
        versions = warehouse.table("dim_products_history").read([CURRENT])

    is_unique = F.col("versions") == 1
    products, metrics = materialize_with_metrics(
        with_search_text(versions)
        .groupBy("product_id")
        .agg(F.count("*").alias("versions"), F.max("search_text").alias("search_text")),
        rows_synced=F.count_if(is_unique),
        conflicts=F.count_if(~is_unique),
    )
    if metrics["conflicts"]:
        conflicts = products.filter(~is_unique).select(
            "product_id", "versions", moment(clock).alias("synced_at")
        )
        warehouse.table("search_conflicts").append(conflicts, run_key)
        if not set_conflicts_aside:
            log.error(
                "search index not synced: %d products have several versions",
                metrics["conflicts"],
            )
            return metrics | {"ok": False, "rows_synced": 0}
    merged = upsert_by_key(
        index.read(),
        products.filter(is_unique).withColumn("last_updated", moment(clock)),
        ["product_id"],
    )
    report = index.rewrite(
        merged,
        run_key,
        counts=action_counts(INSERTED, UPDATED),
        notes=metrics | {"ok": True},
    )
    log.info("search index synced: %s", report)
    return report
