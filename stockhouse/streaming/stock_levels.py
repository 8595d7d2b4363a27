"""Maintain the current stock and hourly activity tables from the CDC stream."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockhouse import change_log
from stockhouse.change_log import LEVEL
from stockhouse.functions.times import hour_start
from stockhouse.schemas import LOW_STOCK_THRESHOLD
from stockhouse.sources.scratch import materialize_with_metrics
from stockhouse.sources.streamed_table import held_by
from stockhouse.sources.warehouse import Warehouse
from stockhouse.streaming import runner

logger = logging.getLogger(__name__)


def track_current_stock(
    warehouse: Warehouse, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the stream that maintains the latest and minimum level per inventory key in ``current_stock``.

    Max and min are unaffected by ordering and duplicates, so no watermark is needed and late rows are never dropped.
    Spark upserts each micro-batch into its state, one row per key, and that state backs the table.
    A commit after each batch records which state version readers see.
    """
    name = "current_stock"
    levels = change_log.get_latest_changes(log, min_level=F.min(LEVEL))
    latest_exprs = [
        "value.max.changed_at",
        "value.max.cdc_id",
        f"value.max.{LEVEL} AS stock_level",
    ]
    retained_batches = int(
        log.sparkSession.conf.get("spark.sql.streaming.minBatchesToRetain")
    )

    def process_batch(batch_df: DataFrame, run_key: str) -> None:
        # Spark commits the aggregation state when the batch is evaluated, so evaluate even a replayed batch once.
        upsert_count = batch_df.count()
        batch_id = runner.parse_batch_id(run_key)
        # Spark retains only recent state versions, so commit periodically even when batches contain no changes.
        if upsert_count or batch_id % max(retained_batches // 2, 1) == 0:
            table = warehouse.table(name)
            state_ref = held_by(
                name, batch_id, ["key.*", *latest_exprs, "value.min AS min_level"]
            )
            table.rewrite(
                table.row().limit(0),
                run_key,
                notes=state_ref | {"pairs_upserted": upsert_count},
            )

    return runner.start(
        warehouse, name, levels, process_batch, every, output_mode="update"
    )


def count_activity(
    warehouse: Warehouse,
    log: DataFrame,
    run_key: str,
    threshold: int = LOW_STOCK_THRESHOLD,
) -> dict:
    """Merge a micro-batch of changes into the hourly counts, rewriting only the affected weekly partitions.

    The log arrives in ``cdc_id`` order, so a high-water mark on that ID is enough to detect duplicates.
    Changes at or below it are duplicates or out of order, and are reported as ``skipped_changes``.
    """
    table = warehouse.table("hourly_stock_activity")
    keys = ["warehouse_id", "hour_start"]
    if existing_report := table.report(run_key):
        return existing_report
    high_water_mark = F.lit(table.latest_note("last_cdc_id")).cast("bigint")
    is_new = (high_water_mark.isNull() | (F.col("cdc_id") > high_water_mark)).alias(
        "is_new"
    )
    hourly_counts, metrics = materialize_with_metrics(
        log.dropna(subset="warehouse_id")
        .select(
            "cdc_id",
            "warehouse_id",
            hour_start(F.col("changed_at")).alias("hour_start"),
            LEVEL,
            is_new,
        )
        .distinct()
        .groupBy(*keys, "is_new")
        .agg(
            F.count("*").alias("changes"),
            F.count_if(F.col(LEVEL) < threshold).alias("low_changes"),
            F.min(LEVEL).alias("min_level"),
            F.max("cdc_id").alias("cdc_id"),
        ),
        weeks=F.collect_set(F.when(F.col("is_new"), table.section)),
        last_cdc_id=F.greatest(F.max("cdc_id"), high_water_mark),
        skipped_changes=F.coalesce(
            F.sum(F.when(~F.col("is_new"), F.col("changes"))), F.lit(0)
        ),
    )
    if metrics["skipped_changes"]:
        logger.warning(
            "%s: %d changes were not above the highest id counted",
            run_key,
            metrics["skipped_changes"],
        )
    if not metrics["weeks"]:
        return metrics
    merged = (
        table.read(metrics["weeks"])
        .unionByName(hourly_counts.filter("is_new").drop("cdc_id", "is_new"))
        .groupBy(*keys)
        .agg(
            F.sum("changes").alias("changes"),
            F.sum("low_changes").alias("low_changes"),
            F.min("min_level").alias("min_level"),
        )
    )
    return table.rewrite(merged, run_key, metrics["weeks"], notes=metrics)


def track_activity(
    warehouse: Warehouse, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the stream that maintains ``hourly_stock_activity``. Late rows update their event-time hour."""
    return runner.start(
        warehouse, "stock_activity", log, partial(count_activity, warehouse), every
    )
