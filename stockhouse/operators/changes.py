"""Upserts and SCD Type 2 updates, expressed as transformations from existing rows to new rows.

These operators tag each output row in an ``action`` column, which jobs use to collect row counts
during the write.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockhouse.functions.columns import all_not_null
from stockhouse.functions.times import moment
from stockhouse.operators.joins import lookup_join, anti_join
from stockhouse.operators.timeline import (
    WindowMeasure,
    Timeline,
    following,
    running_sum,
)
from stockhouse.sources.buckets import Buckets
from stockhouse.sources.scratch import materialize_with_metrics

KEPT = "kept"
UPDATED = "updated"
CLOSED = "closed"
INSERTED = "inserted"


def with_action(df: DataFrame, action: str) -> DataFrame:
    """Tag every row with the given ``action``."""
    return df.withColumn("action", F.lit(action))


def action_counts(*actions: str) -> dict[str, Column]:
    """Return aggregates named ``rows_ACTION`` that count the rows with each action."""
    return {
        f"rows_{action}": F.count_if(F.col("action") == action) for action in actions
    }


def upsert(
    target: DataFrame,
    batch: DataFrame,
    buckets: Buckets,
    order: Sequence[str],
    insert_only: Sequence[str] = (),
    is_provided: Callable[[str], Column] = lambda column: F.lit(True),
    has_skewed_keys: bool = False,
) -> DataFrame:
    """Upsert ``batch`` into ``target`` as if its records were applied sequentially in ``order``.

    Each column takes its value, even a null, from the latest record for which ``is_provided`` is true.
    ``insert_only`` columns keep the existing value, or take the first record's value for a new key. Null
    keys never match, so those records are all inserted. Duplicate keys in the target are kept and all updated.

    The join keys come from ``buckets``. The batch is reduced to one row per key and partitioned into those
    buckets, so a target with the same bucketing is scanned once without a shuffle, and the result can be
    written without repartitioning. That join puts all target rows for a key in one task. Set ``has_skewed_keys``
    to use a join that Spark can split instead, at the cost of a second scan of the target's keys and a shuffle.
    """
    keys = buckets.keys
    value_columns = [name for name in target.columns if name not in keys]

    def resolve_batch_value(name: str) -> Column:
        ordered_value = F.struct(*order, F.col(name).alias("value"))
        return (
            F.min(ordered_value)
            if name in insert_only
            else F.max(F.when(is_provided(name), ordered_value))
        )

    has_key = all_not_null(keys)
    updates = (
        batch.filter(has_key)
        .groupBy(*keys)
        .agg(
            F.struct(
                *(resolve_batch_value(name).alias(name) for name in value_columns)
            ).alias("_new")
        )
    )

    new = F.col("_new")
    is_insert = F.isnull("_stored")

    def merge_column(name: str) -> Column:
        use_new_value = is_insert if name in insert_only else new[name].isNotNull()
        return F.when(use_new_value, new[name]["value"]).otherwise(F.col(name))

    existing = target.withColumn("_stored", F.lit(True))
    if has_skewed_keys:
        inserts = anti_join(updates, target, keys)
        joined = lookup_join(existing, updates, keys).unionByName(
            inserts, allowMissingColumns=True
        )
    else:
        joined = existing.join(buckets.dealt(updates).hint("merge"), keys, "full")
    action = F.when(is_insert, INSERTED).when(new.isNull(), KEPT).otherwise(UPDATED)
    merged = joined.withColumns(
        {name: merge_column(name) for name in value_columns}
    ).select(*target.columns, action.alias("action"))
    null_key_rows = with_action(
        batch.filter(~has_key).select(*target.columns), INSERTED
    )
    return (
        buckets.gathered(merged.union(null_key_rows))
        if has_skewed_keys
        else merged.union(buckets.gathered(null_key_rows))
    )


def upsert_by_key(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert whole rows with a single join. Both sides must be unique on ``keys``."""
    value_columns = [name for name in target.columns if name not in keys]
    old, new = F.col("_old"), F.col("_new")
    joined = target.select(*keys, F.struct(*value_columns).alias("_old")).join(
        batch.select(*keys, F.struct(*value_columns).alias("_new")), list(keys), "full"
    )
    action = F.when(new.isNull(), KEPT).when(old.isNull(), INSERTED).otherwise(UPDATED)
    return joined.select(
        *keys,
        *(F.coalesce(new, old)[name].alias(name) for name in value_columns),
        action.alias("action"),
    )


def expire_where(versions: DataFrame, condition: Column, end_date: Column) -> DataFrame:
    """Expire the current versions that match ``condition``."""
    action = F.when(F.col("is_current") & condition, CLOSED).otherwise(KEPT)
    is_closed = F.col("action") == CLOSED
    return versions.withColumn("action", action).withColumns(
        {
            "end_date": F.when(is_closed, end_date).otherwise(F.col("end_date")),
            "is_current": F.when(is_closed, False).otherwise(F.col("is_current")),
        }
    )


def expire_keys(
    versions: DataFrame,
    to_expire: DataFrame,
    keys: Sequence[str],
    effective_at: datetime,
) -> DataFrame:
    """Expire the current versions of all keys present in ``to_expire``."""
    flagged = lookup_join(
        versions,
        to_expire.select(*keys).distinct().withColumn("_closes", F.lit(True)),
        keys,
    )
    return expire_where(flagged, F.col("_closes"), moment(effective_at)).select(
        *versions.columns, "action"
    )


def supersede_versions(
    versions: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    effective_at: datetime,
    open_end: datetime | None,
) -> DataFrame:
    """Insert ``updates`` as current versions and expire the versions they replace, both as of ``effective_at``.

    Columns missing from ``updates``, such as a surrogate key, are null in the new versions.
    """
    new_versions = updates.withColumns(
        {"start_date": moment(effective_at), **validity_columns(moment(None), open_end)}
    )
    existing_versions = expire_keys(versions, updates, keys, effective_at)
    return existing_versions.unionByName(
        with_action(new_versions, INSERTED), allowMissingColumns=True
    )


def with_row_index(df: DataFrame, column: str) -> DataFrame:
    """Add a zero-based row index in ``column``. Materializes first to keep it stable across tasks and retries."""
    materialized, metrics = materialize_with_metrics(
        df.withColumn("_id", F.monotonically_increasing_id()), rows=F.count("*")
    )
    numbered = Timeline.fit(materialized, [], ["_id"], metrics["rows"]).scan(
        materialized, _number=running_sum(F.lit(1))
    )
    return numbered.select((F.col("_number") - 1).alias(column), *df.columns)


def with_surrogate_keys(df: DataFrame, column: str, highest_taken: int) -> DataFrame:
    """Assign consecutive surrogate keys in ``column``, starting after the highest existing key."""
    return with_row_index(df, column).withColumn(
        column, F.col(column) + highest_taken + 1
    )


def validity_columns(
    next_start: Column, open_end: datetime | None
) -> dict[str, Column]:
    """Return ``end_date`` and ``is_current`` for a version that is valid until the next one starts."""
    return {
        "end_date": F.coalesce(next_start, moment(open_end)),
        "is_current": next_start.isNull(),
    }


def build_scd2_versions(
    timeline: Timeline,
    states: DataFrame,
    open_end: datetime | None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Convert states to SCD Type 2 versions, each valid from the timeline's first order column until the next state."""
    start = F.col(timeline.order[0])
    with_next_start = timeline.scan(states, _next_start=following(start), **measures)
    return with_next_start.withColumns(
        {"start_date": start, **validity_columns(F.col("_next_start"), open_end)}
    ).drop("_next_start")
