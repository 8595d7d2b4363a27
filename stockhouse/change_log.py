"""Stock change log (CDC) transformations shared by the jobs and reports.

A *change* is a log row with non-null inventory keys and stock level, counted once per ``cdc_id``.
Changes for each product-warehouse pair are ordered by ``changed_at`` and then ``cdc_id``, because
rows arrive late and out of order.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockhouse.functions.columns import all_not_null
from stockhouse.functions.times import moment
from stockhouse.operators.groups import last_per_key
from stockhouse.operators.timeline import WindowMeasure, Timeline, previous
from stockhouse.schemas import INVENTORY_KEYS

LEVEL = "new_stock_level"
ORDER_COLUMNS = ["changed_at", "cdc_id"]


def is_usable() -> Column:
    """Check that both inventory keys and the stock level are non-null."""
    return all_not_null([*INVENTORY_KEYS, LEVEL])


def filter_valid_changes(log: DataFrame) -> DataFrame:
    """Keep rows with non-null inventory keys and stock level, including redelivered duplicates."""
    return log.filter(is_usable())


def before(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Return rows with ``changed_at`` strictly before the cutoff."""
    return log.filter(F.col("changed_at") < moment(cutoff))


def get_latest_changes(log: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest change per product-warehouse pair, with any ``aggregates`` over the pair's valid rows."""
    return last_per_key(
        filter_valid_changes(log), INVENTORY_KEYS, [*ORDER_COLUMNS, LEVEL], **aggregates
    )


def build_change_timeline(
    log: DataFrame, since: datetime | None = None, **measures: WindowMeasure
) -> tuple[Timeline, DataFrame]:
    """Return a timeline for further scans and the valid rows processed by ``sequence_changes``.

    With ``since``, each pair's earlier changes are reduced to the latest one before sorting.
    That row is the opening balance and has no previous level.
    """
    recent = log if since is None else log.filter(F.col("changed_at") >= moment(since))
    timeline = Timeline.fit(recent, INVENTORY_KEYS, ORDER_COLUMNS)
    rows = (
        filter_valid_changes(recent)
        if since is None
        else filter_valid_changes(recent).unionByName(
            get_latest_changes(before(log, since))
        )
    )
    return timeline, sequence_changes(timeline, rows, **measures)


def sequence_changes(
    timeline: Timeline, rows: DataFrame, **measures: WindowMeasure
) -> DataFrame:
    """Add ``previous_level``, ``is_first_copy`` and any other window measures in one sorted pass.

    A redelivered duplicate sorts directly after its original, so it adds no stock movement or duration.
    Filter on ``is_first_copy`` to deduplicate before counting or returning rows.
    """
    sequenced = timeline.scan(
        rows.distinct() if timeline.heavy_ties else rows,
        previous_level=previous(F.col(LEVEL)),
        previous_id=previous(F.col("cdc_id")),
        **measures,
    )
    return sequenced.withColumn(
        "is_first_copy", ~F.col("cdc_id").eqNullSafe(F.col("previous_id"))
    ).drop("previous_id")


def outflow() -> Column:
    """Return the stock decrease for a sequenced change, or 0 for an increase or a first change."""
    return F.greatest(F.col("previous_level") - F.col(LEVEL), F.lit(0))


def inflow() -> Column:
    """Return the stock increase for a sequenced change, or 0 for a decrease or a first change."""
    return F.greatest(F.col(LEVEL) - F.col("previous_level"), F.lit(0))
