"""Reconcile incoming stock counts with the CDC changes from the preceding hour.

A count is buffered in ``waiting_counts`` until the CDC watermark passes it, and is then reconciled.
Changes that pending or future counts may need are appended to ``recent_changes`` and expired by daily
partition; they are never rewritten. Spark's built-in stream-stream outer join would wait for the slower
stream and cannot emit its final unmatched rows when the streams end; ``flush_pending_counts`` can.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockhouse import change_log
from stockhouse.change_log import LEVEL
from stockhouse.functions.times import interval, moment, parse_utc, period_number
from stockhouse.operators.joins import lookup_join, unseen, anti_join
from stockhouse.schemas import INVENTORY_KEYS
from stockhouse.sources.scratch import materialize
from stockhouse.sources.warehouse import Warehouse
from stockhouse.streaming import runner

LOOKBACK = timedelta(minutes=60)


def _is_count() -> Column:
    return F.col("cdc_id").isNull()


def to_backlog_events(counts: DataFrame, log: DataFrame) -> DataFrame:
    """Union valid stock counts and changes into the backlog schema. Only changes have a ``cdc_id``."""
    counts_df = (
        counts.select(*INVENTORY_KEYS, "last_stock_check", "stock_level")
        .toDF(*INVENTORY_KEYS, "moment", "level")
        .dropna()
    )
    changes_df = change_log.filter_valid_changes(log).withColumnsRenamed(
        {"changed_at": "moment", LEVEL: "level"}
    )
    return counts_df.unionByName(changes_df, allowMissingColumns=True)


def join_counts_to_changes(events: DataFrame) -> DataFrame:
    """Left join each distinct stock count to the changes in its lookback window.

    The range join uses time bins as long as the lookback, so each count is compared only with
    changes in its own bin and the previous one.
    """
    event_time = F.col("moment")
    check_time = F.col("last_stock_check")
    counts_df = (
        events.filter(_is_count())
        .select(
            *INVENTORY_KEYS,
            event_time.alias("last_stock_check"),
            F.col("level").alias("counted_level"),
        )
        .distinct()
    )
    check_period = period_number(check_time, LOOKBACK)
    binned_counts_df = counts_df.withColumn(
        "period", F.explode(F.array(check_period - 1, check_period))
    )
    changes_df = events.filter(~_is_count()).withColumn(
        "period", period_number(event_time, LOOKBACK)
    )
    matched_df = (
        lookup_join(changes_df, binned_counts_df, [*INVENTORY_KEYS, "period"], "inner")
        .filter(event_time.between(check_time - interval(LOOKBACK), check_time))
        .select(*counts_df.columns, "cdc_id", F.col("level").alias("log_level"))
        .distinct()
    )
    # If one count has many matches, the skewed partition can be split for this anti join, but not for a left join.
    matched_df = materialize(
        matched_df.withColumn("difference", F.col("counted_level") - F.col("log_level"))
    )
    return matched_df.unionByName(
        anti_join(counts_df, matched_df, counts_df.columns), allowMissingColumns=True
    )


def settle_increment(warehouse: Warehouse, events: DataFrame, run_key: str) -> None:
    """Reconcile counts older than the CDC watermark, and buffer the events that later micro-batches need."""
    pending_table = warehouse.table("waiting_counts")
    changes_table = warehouse.table("recent_changes")
    if pending_table.report(run_key) is not None:
        return
    event_time = F.col("moment")

    def build_watermark(key: str, source_filter: Column) -> Column:
        previous_watermark = F.lit(pending_table.latest_note(key)).cast("timestamp_ntz")
        return (
            F.greatest(F.max(F.when(source_filter, event_time)), previous_watermark)
            .cast("string")
            .alias(key)
        )

    watermarks = (
        events.agg(
            build_watermark("counts_until", _is_count()),
            build_watermark("changes_until", ~_is_count()),
        )
        .first()
        .asDict()
    )
    counts_watermark, changes_watermark = (
        parse_utc(text) if text else datetime.min + LOOKBACK
        for text in watermarks.values()
    )
    is_due = event_time < moment(changes_watermark)
    retention_cutoff = min(counts_watermark, changes_watermark) - LOOKBACK

    new_counts_df = events.filter(_is_count()).drop("cdc_id")
    new_changes_df = events.filter(~_is_count())
    due_days = [
        day
        for day in pending_table.labels()
        if day <= changes_watermark.date().isoformat()
    ]
    counts_df = pending_table.read(due_days).unionByName(new_counts_df)
    _reconcile_counts(warehouse, counts_df.filter(is_due), new_changes_df, run_key)

    expired_days = [
        day
        for day in changes_table.labels()
        if day < retention_cutoff.date().isoformat()
    ]
    changes_table.rewrite(
        new_changes_df.filter(event_time >= moment(retention_cutoff)),
        run_key,
        expired_days,
    )
    pending_table.rewrite(
        counts_df.filter(~is_due), run_key, due_days, notes=watermarks
    )


def flush_pending_counts(warehouse: Warehouse) -> dict:
    """Reconcile all pending counts. Call this once the CDC stream has ended."""
    pending_table = warehouse.table("waiting_counts")
    if not pending_table.labels():
        return {"rows_written": 0}
    run_key = f"count_checks/end/{pending_table.version()}"
    report = _reconcile_counts(
        warehouse,
        pending_table.read(),
        warehouse.table("recent_changes").read([]),
        run_key,
    )
    pending_table.rewrite(pending_table.read([]), run_key)
    return report


def _reconcile_counts(
    warehouse: Warehouse, counts: DataFrame, new_changes_df: DataFrame, run_key: str
) -> dict:
    """Append results for unreconciled counts, reading only the daily change partitions in their lookback range."""
    checks_table = warehouse.table("count_checks")
    changes_table = warehouse.table("recent_changes")
    candidates_df = counts.select(
        *INVENTORY_KEYS,
        F.col("moment").alias("last_stock_check"),
        F.col("level").alias("counted_level"),
    )
    weeks, min_time, max_time = candidates_df.agg(
        F.collect_set(checks_table.section),
        F.min("last_stock_check"),
        F.max("last_stock_check"),
    ).first()
    if not weeks:
        return {"rows_written": 0}
    unreconciled_df = unseen(
        candidates_df.distinct(),
        checks_table.read(weeks).filter(F.col("last_stock_check") >= moment(min_time)),
        candidates_df.columns,
    )
    start_day = (max(min_time, datetime.min + LOOKBACK) - LOOKBACK).date()
    stored_changes_df = changes_table.read(
        [
            day
            for day in changes_table.labels()
            if start_day.isoformat() <= day <= max_time.date().isoformat()
        ]
    )
    events = unreconciled_df.toDF(*counts.columns).unionByName(
        stored_changes_df.unionByName(new_changes_df), allowMissingColumns=True
    )
    return checks_table.append(join_counts_to_changes(events), run_key)


def check_counts(
    warehouse: Warehouse, counts: DataFrame, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the stream that populates ``count_checks``. Each input must arrive in event-time order."""
    return runner.start(
        warehouse,
        "count_checks",
        to_backlog_events(counts, log),
        partial(settle_increment, warehouse),
        every,
    )
