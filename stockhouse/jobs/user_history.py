"""Merge user profile uploads into the SCD2 user history."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockhouse.functions.times import parse_utc, within
from stockhouse.operators.changes import (
    CLOSED,
    INSERTED,
    action_counts,
    build_scd2_versions,
    expire_where,
    with_action,
    validity_columns,
)
from stockhouse.operators.groups import repeat_rows
from stockhouse.operators.joins import lookup_join, anti_join
from stockhouse.operators.timeline import Timeline
from stockhouse.schemas import OPEN_END_DATE, USER_ATTRIBUTES
from stockhouse.sources.sections import CURRENT
from stockhouse.sources.tables import Table
from stockhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Break timestamp ties by attribute values so that version order is deterministic across runs.
UPLOAD_ORDER = ["upload_date", *USER_ATTRIBUTES]
VERSION_COLUMNS = ["user_id", *USER_ATTRIBUTES, "start_date", "end_date", "is_current"]


def uploads_between(uploads: DataFrame, after: datetime, until: datetime) -> DataFrame:
    """Return the uploads with an ``upload_date`` in ``(after, until]``."""
    return uploads.filter(within(F.col("upload_date"), after, until))


def first_uploads(uploads: DataFrame) -> DataFrame:
    """Return each user's earliest upload timestamp as ``first_upload``."""
    return uploads.groupBy("user_id").agg(F.min("upload_date").alias("first_upload"))


def close_superseded_versions(history: DataFrame, uploads: DataFrame) -> DataFrame:
    """Expire each current version at its user's first upload, if it started strictly before that upload."""
    first_upload = F.col("first_upload")
    joined = lookup_join(history, first_uploads(uploads), ["user_id"])
    return expire_where(joined, F.col("start_date") < first_upload, first_upload).drop(
        "first_upload"
    )


def build_upload_versions(
    uploads: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Build one version per upload, even if unchanged, valid until the user's next upload."""
    uploads = uploads.select("user_id", *UPLOAD_ORDER)
    timeline = Timeline.fit(uploads, ["user_id"], UPLOAD_ORDER, row_count)
    if not timeline.heavy_ties:
        return build_scd2_versions(timeline, uploads, OPEN_END_DATE).select(
            *VERSION_COLUMNS
        )

    # All but the last duplicate of an upload become zero-length versions, so they need no sorting.
    deduplicated = uploads.groupBy(*uploads.columns).agg(
        (F.count("*") - 1).alias("extra_copies")
    )
    upload_date = F.col("upload_date")
    zero_length_versions = repeat_rows(deduplicated, "extra_copies").withColumns(
        {"start_date": upload_date, **validity_columns(upload_date, OPEN_END_DATE)}
    )
    return (
        build_scd2_versions(timeline, deduplicated, OPEN_END_DATE)
        .select(*VERSION_COLUMNS)
        .union(zero_length_versions.select(*VERSION_COLUMNS))
    )


def find_unloaded_versions(
    uploads: DataFrame, history: DataFrame, after: datetime, until: datetime
) -> DataFrame:
    """Return the versions in a time range whose ``(user_id, start_date)`` is not yet in the history."""
    loaded_versions = history.filter(within(F.col("start_date"), after, until))
    return anti_join(
        build_upload_versions(uploads_between(uploads, after, until)),
        loaded_versions,
        ["user_id", "start_date"],
    )


def range_run_key(after: datetime, until: datetime) -> str:
    """Return the run key for loading a time range."""
    return f"user_history/{after.isoformat()}/{until.isoformat()}"


def merge_uploads(
    history_table: Table,
    uploads: DataFrame,
    after: datetime,
    until: datetime,
    run_key: str,
    notes: dict,
) -> dict:
    """Expire and insert versions for any time range in a single commit that rewrites the current versions."""
    with history_table.unchanged():
        current_versions = history_table.read([CURRENT])
        all_versions = history_table.read()
    existing_versions = close_superseded_versions(
        current_versions, uploads_between(uploads, after, until)
    )
    new_versions = with_action(
        find_unloaded_versions(uploads, all_versions, after, until), INSERTED
    )
    counts = action_counts(CLOSED, INSERTED)
    counts["rows_updated"] = counts["rows_closed"]
    return history_table.rewrite(
        existing_versions.unionByName(new_versions), run_key, [CURRENT], counts, notes
    )


def load_user_history(warehouse: Warehouse, start_after: str, end_at: str) -> dict:
    """Load the uploads in ``(start_after, end_at]``; both bounds are timestamp strings with a UTC offset.

    Returns a report with ``rows_updated``, ``rows_inserted`` and the bounds. The load is idempotent per range.
    """
    after = parse_utc(start_after)
    until = parse_utc(end_at)
    report = merge_uploads(
        warehouse.table("dim_user_history"),
        warehouse.read("stg_userprofile"),
        after,
        until,
        run_key=range_run_key(after, until),
        notes={"start_after": start_after, "end_at": end_at},
    )
    log.info("user history loaded: %s", report)
    return report
