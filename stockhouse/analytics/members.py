"""Member reports covering incremental loads, membership tiers and duplicate accounts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockhouse.functions.run_keys import INITIAL_CURSOR, cursor_text, profile_run_key
from stockhouse.functions.text import lower_and_trim, or_default
from stockhouse.functions.times import (
    hour_start,
    interval,
    moment,
    seconds_between,
    week_start,
)
from stockhouse.operators.components import find_linked_groups
from stockhouse.operators.daily import DailySnapshotSchedule, resolve_overlapping_spans
from stockhouse.operators.joins import lookup_join
from stockhouse.operators.timeline import Timeline, earlier_max, previous
from stockhouse.sources.scratch import materialize


def with_poll_cursor(uploads_df: DataFrame) -> DataFrame:
    """Add ``polled_at``, the first hourly poll to see each upload, and ``cursor_at``, the cursor before that poll.

    The cursor is the maximum ``upload_date`` loaded in any earlier hour, so it can be computed from hourly aggregates.
    """
    polled_uploads_df = uploads_df.withColumn(
        "polled_at", hour_start(F.col("loaded_at")) + interval(timedelta(hours=1))
    )
    polls_df = materialize(
        polled_uploads_df.groupBy("polled_at").agg(F.max("upload_date").alias("newest"))
    )
    cursors_df = Timeline.fit(polls_df, [], ["polled_at"]).scan(
        polls_df, cursor_at=earlier_max(F.col("newest"))
    )
    cursors_df = cursors_df.select(
        "polled_at", F.greatest("cursor_at", moment(INITIAL_CURSOR)).alias("cursor_at")
    )
    return lookup_join(polled_uploads_df, cursors_df, ["polled_at"], "inner")


def cursor_windows(uploads_df: DataFrame) -> DataFrame:
    """Return the incremental load window for each poll that finds uploads newer than its cursor."""
    return (
        with_poll_cursor(uploads_df)
        .filter(F.col("upload_date") > F.col("cursor_at"))
        .groupBy("polled_at", F.col("cursor_at").alias("start_after"))
        .agg(F.max("upload_date").alias("end_at"), F.count("*").alias("new_rows"))
        .withColumn("cursor_text", cursor_text(F.col("end_at")))
        .withColumn("run_key", profile_run_key(F.col("cursor_text")))
    )


def find_missed_uploads(uploads_df: DataFrame) -> DataFrame:
    """Find uploads that are never loaded because their timestamp is null or is at or before the cursor."""
    upload_date = F.col("upload_date")
    cursor = F.col("cursor_at")
    reason = F.when(upload_date.isNull(), "unstamped").when(
        upload_date <= cursor, "late"
    )
    return (
        with_poll_cursor(uploads_df)
        .select(
            "user_id",
            upload_date,
            "loaded_at",
            cursor,
            reason.alias("reason"),
            seconds_between(upload_date, cursor).alias("behind_seconds"),
        )
        .dropna(subset="reason")
    )


def tier_transitions(uploads_df: DataFrame) -> DataFrame:
    """Count tier transitions and distinct members per week, source tier and target tier."""
    valid_df = uploads_df.select(
        "user_id", "upload_date", lower_and_trim(F.col("member_tier")).alias("to_tier")
    ).dropna()
    deduped_df = valid_df.groupBy("user_id", "upload_date").agg(
        F.max("to_tier").alias("to_tier")
    )
    return (
        Timeline.fit(uploads_df, ["user_id"], ["upload_date"])
        .scan(deduped_df, from_tier=previous(F.col("to_tier")))
        .filter(F.col("from_tier") != F.col("to_tier"))
        .groupBy(
            week_start(F.col("upload_date")).alias("week_start"), "from_tier", "to_tier"
        )
        .agg(F.count("*").alias("moves"), F.count_distinct("user_id").alias("users"))
    )


def tier_membership(
    history_df: DataFrame, schedule: DailySnapshotSchedule
) -> DataFrame:
    """Count members per tier at each daily snapshot. If a user's versions overlap, the latest is used."""
    version = F.struct(
        "start_date",
        or_default(lower_and_trim(F.col("member_tier")), "unknown").alias("tier"),
    )
    spans_df = schedule.spans(
        history_df.dropna(subset="user_id"), F.col("start_date"), F.col("end_date")
    )
    resolved_df = resolve_overlapping_spans(
        spans_df.withColumn("version", version), ["user_id"], ["version"]
    )
    totals_df = schedule.totals(
        resolved_df.withColumn("tier", F.col("version.tier")),
        ["tier"],
        "snapshot_date",
        users=F.lit(1),
    )
    return totals_df.dropna(subset="tier")


def group_accounts_by_identity(
    uploads_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Group accounts that have ever shared a name and date of birth, linking transitively across name changes."""
    columns = ["user_id", "name", "date_of_birth"]
    normalized_name = F.regexp_replace(lower_and_trim(F.col("name")), " +", " ")
    identity_key = F.concat(
        F.col("date_of_birth").cast("string"), F.lit(" "), normalized_name
    )
    return find_linked_groups(
        uploads_df.select(*columns).union(history_df.select(*columns)),
        "user_id",
        identity_key,
    )
