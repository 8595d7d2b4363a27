"""Maintenance jobs that repair, rebuild and compact the product and user SCD2 tables.

Incremental loads never revisit history, so gaps, overlaps and redundant versions accumulate. Each job
is idempotent per run key and returns the rows it wrote.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockhouse.functions.times import moment
from stockhouse.operators.changes import (
    CLOSED,
    KEPT,
    action_counts,
    build_scd2_versions,
    expire_where,
    with_action,
)
from stockhouse.operators.groups import last_per_key
from stockhouse.operators.joins import lookup_join
from stockhouse.operators.timeline import (
    Timeline,
    earlier_max,
    following,
    latest,
    previous,
    running_sum,
    total,
)
from stockhouse.schemas import OPEN_END_DATE, PRODUCT_ATTRIBUTES, USER_ATTRIBUTES
from stockhouse.sources.sections import CURRENT
from stockhouse.sources.warehouse import Warehouse


def expire_unlisted(
    warehouse: Warehouse, listed_products: DataFrame, clock: datetime
) -> DataFrame:
    """Expire the current versions of products missing from ``listed_products`` and return the full history.

    An empty input expires nothing, since it indicates a broken feed rather than an empty catalog.
    """
    history = warehouse.table("dim_products_history")
    run_key = f"expire_unlisted/{clock.isoformat()}"
    listed_ids = (
        listed_products.select("product_id")
        .dropna()
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    has_listed_ids = listed_ids.agg(F.count("*") > 0).scalar()
    flagged = lookup_join(history.read([CURRENT]), listed_ids, ["product_id"])
    expired = expire_where(
        flagged, F.col("listed").isNull() & has_listed_ids, moment(clock)
    ).drop("listed")
    history.rewrite(expired, run_key, [CURRENT], action_counts(CLOSED))
    return history.written(run_key).unionByName(
        with_action(history.untouched(run_key), KEPT)
    )


def repair_product_history(history: DataFrame) -> DataFrame:
    """Fix gaps and overlaps between each product's versions, adding ``changed`` and ``dropped_rows`` columns.

    Versions with the same start date are deduplicated, keeping the highest ``pk_id``. The latest version
    is open if any of the product's rows was current; a discontinued product stays closed.
    """
    deduplicated = last_per_key(
        history,
        ["product_id", "start_date"],
        ["pk_id", *PRODUCT_ATTRIBUTES, "end_date", "is_current"],
        dropped_rows=F.count("*") - 1,
        current_rows=F.count_if("is_current"),
    )
    windowed = Timeline.fit(history, ["product_id"], ["start_date"]).scan(
        deduplicated,
        next_start=following(F.col("start_date")),
        current_anywhere=total(F.col("current_rows")),
    )
    is_open = F.col("next_start").isNull() & (F.col("current_anywhere") > 0)
    end_date = F.when(~is_open, F.coalesce("next_start", "end_date"))
    is_changed = ~end_date.eqNullSafe(F.col("end_date")) | (
        is_open != F.col("is_current")
    )
    repaired = windowed.withColumns(
        {"end_date": end_date, "is_current": is_open, "changed": is_changed}
    )
    return repaired.select(*history.columns, "changed", "dropped_rows")


def dropped_product_keys(history: DataFrame) -> DataFrame:
    """Map each ``pk_id`` dropped by the repair to the surrogate key that replaces it."""
    version_keys = ["product_id", "start_date"]
    key_stats = history.groupBy(*version_keys).agg(
        F.max("pk_id").alias("kept_pk_id"), F.count("*").alias("versions")
    )
    duplicates = lookup_join(
        history, key_stats.filter(F.col("versions") > 1), version_keys, "inner"
    )
    return duplicates.filter(F.col("pk_id") != F.col("kept_pk_id")).select(
        F.col("pk_id").alias("dropped_pk_id"), "kept_pk_id"
    )


def repair_products(warehouse: Warehouse, run_key: str) -> DataFrame:
    """Repair the stored product history, writing the key map first so that no dropped key is ever unmapped."""
    history = warehouse.table("dim_products_history")
    warehouse.table("product_key_map").append(
        dropped_product_keys(history.read()), run_key
    )
    history.rewrite(repair_product_history(history.read()), run_key)
    return history.written(run_key)


def build_product_history(staging: DataFrame) -> DataFrame:
    """Build an SCD2 history from staged records, tracking every attribute and the exact price."""
    valid = staging.dropna(subset=["product_id", "update_at"])
    timeline = Timeline.fit(valid, ["product_id"], ["update_at"])
    attrs = F.struct(*PRODUCT_ATTRIBUTES)
    records = timeline.scan(
        last_per_key(valid, ["product_id", "update_at"], PRODUCT_ATTRIBUTES),
        before=previous(attrs),
    )
    changes = records.filter(~attrs.eqNullSafe(F.col("before")))
    return build_scd2_versions(
        timeline, changes, open_end=None, version_no=running_sum(F.lit(1))
    ).select(
        "product_id",
        F.col("version_no").cast("int"),
        *PRODUCT_ATTRIBUTES,
        "start_date",
        "end_date",
        "is_current",
    )


def rebuild_products(warehouse: Warehouse, run_key: str) -> DataFrame:
    """Rebuild ``product_source_history`` from staging. Fact rows still reference ``dim_products_history``."""
    target = warehouse.table("product_source_history")
    target.rewrite(build_product_history(warehouse.read("stg_products")), run_key)
    return target.written(run_key)


def backfill_users(warehouse: Warehouse, run_key: str) -> DataFrame:
    """Rebuild the user history by event time from all stored versions and uploads, tagging each with its ``source``.

    A stored version takes precedence over an upload with the same timestamp. Rows with a null user ID
    or timestamp cannot be sequenced and are written to ``rejected_profiles``.
    """
    history = warehouse.table("dim_user_history")
    existing = history.read().select(
        "user_id", *USER_ATTRIBUTES, "start_date", F.lit("history").alias("source")
    )
    combined = existing.union(
        warehouse.read("stg_userprofile").select(
            "user_id", *USER_ATTRIBUTES, "upload_date", F.lit("upload")
        )
    )
    is_valid = F.col("user_id").isNotNull() & F.col("start_date").isNotNull()
    warehouse.table("rejected_profiles").append(combined.filter(~is_valid), run_key)

    candidates = combined.filter(is_valid).withColumn(
        "is_stored", F.col("source") == "history"
    )
    deduplicated = last_per_key(
        candidates, ["user_id", "start_date"], ["is_stored", *USER_ATTRIBUTES, "source"]
    )
    versions = build_scd2_versions(
        Timeline.fit(candidates, ["user_id"], ["start_date"]),
        deduplicated,
        OPEN_END_DATE,
    )
    history.rewrite(
        versions.select(
            "user_id",
            *USER_ATTRIBUTES,
            "start_date",
            "end_date",
            "is_current",
            "source",
        ),
        run_key,
    )
    return history.written(run_key)


def compact_user_history(history: DataFrame) -> DataFrame:
    """Merge each user's adjacent or overlapping versions with identical attributes (gaps and islands).

    Rows with a null user ID and versions without a positive duration are dropped.
    """
    profile_cols = ["user_id", *USER_ATTRIBUTES]
    period_cols = ["start_date", "end_date"]
    valid = history.filter(
        F.col("user_id").isNotNull() & (F.col("end_date") > F.col("start_date"))
    )
    timeline = Timeline.fit(valid, profile_cols, period_cols)
    versions = valid.groupBy(*profile_cols, *period_cols).agg(
        F.bool_or("is_current").alias("is_current"), F.count("*").alias("copies")
    )
    with_prior_max_end = timeline.scan(versions, reached=earlier_max(F.col("end_date")))
    is_island_start = F.col("reached").isNull() | (
        F.col("start_date") > F.col("reached")
    )
    return (
        timeline.scan(
            with_prior_max_end,
            stretch_start=latest(F.when(is_island_start, F.col("start_date"))),
        )
        .groupBy(*profile_cols, F.col("stretch_start").alias("start_date"))
        .agg(
            F.max("end_date").alias("end_date"),
            F.bool_or("is_current").alias("is_current"),
            F.sum("copies").alias("merged_rows"),
        )
    )


def compact_users(warehouse: Warehouse, run_key: str) -> DataFrame:
    """Overwrite the user history with its compacted form."""
    history = warehouse.table("dim_user_history")
    history.rewrite(compact_user_history(history.read()), run_key)
    return history.written(run_key)
