"""Reports on scheduler job runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockhouse.functions.text import null_if_empty, or_default
from stockhouse.functions.times import micros_between, seconds_between
from stockhouse.jobs.failures import failure_events
from stockhouse.operators.groups import find_streaks, with_median
from stockhouse.operators.timeline import Timeline, previous
from stockhouse.schemas import TERMINAL_STATUSES, RUN_KEY_COLUMNS


def runs(events_df: DataFrame) -> DataFrame:
    """Return one row per run with its first event date, earliest start, and first terminal time and ``outcome``."""

    def get_first_event_time(status: str) -> Column:
        return F.min(F.when(F.col("status") == status, F.col("event_time")))

    ended_at = F.least(*map(get_first_event_time, TERMINAL_STATUSES))
    return events_df.groupBy(*RUN_KEY_COLUMNS).agg(
        F.min("event_time").cast("date").alias("run_date"),
        get_first_event_time("STARTED").alias("started_at"),
        ended_at.alias("ended_at"),
        F.coalesce(
            *(
                F.when(get_first_event_time(status) == ended_at, status)
                for status in TERMINAL_STATUSES
            )
        ).alias("outcome"),
    )


def daily_job_health(events_df: DataFrame) -> DataFrame:
    """Compute outcome counts and the median and maximum run duration per job and day."""
    group_keys = ["job_name", "run_date"]
    outcome = F.col("outcome")
    duration_micros = micros_between(F.col("started_at"), F.col("ended_at"))
    durations_df = runs(events_df).withColumn(
        "seconds", F.when(duration_micros >= 0, duration_micros / 1e6)
    )
    timeline = Timeline.fit(
        events_df.withColumn("run_date", F.col("event_time").cast("date")),
        group_keys,
        ["run_id"],
    )
    return (
        with_median(timeline, durations_df, "seconds", "median_seconds")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("runs"),
            F.count_if(outcome == "SUCCESS").alias("succeeded"),
            F.count_if(outcome == "FAILURE").alias("failed"),
            F.count_if(outcome == "CANCELED").alias("canceled"),
            F.count_if(outcome.isNull()).alias("unfinished"),
            F.max("median_seconds").alias("median_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def find_failure_incidents(events_df: DataFrame) -> DataFrame:
    """Find each job's streaks of consecutive failed runs and the time a successful run ended each streak."""
    timeline = Timeline.fit(
        events_df.withColumnRenamed("event_time", "ended_at"),
        ["job_name"],
        ["ended_at", "run_id"],
    )
    is_failure = F.col("outcome") == "FAILURE"
    completed_runs_df = timeline.scan(
        runs(events_df).filter(F.col("outcome") != "CANCELED"),
        failed_before=previous(is_failure),
    )
    return find_streaks(
        timeline, completed_runs_df, is_failure, F.col("failed_before")
    ).select(
        "job_name",
        F.col("run_id").alias("first_run_id"),
        F.col("ended_at").alias("started_at"),
        F.col("length").alias("failed_runs"),
        F.col("broken_at").alias("recovered_at"),
        seconds_between(F.col("ended_at"), F.col("broken_at")).alias("outage_seconds"),
    )


def group_failures_by_signature(events_df: DataFrame) -> DataFrame:
    """Group failures by the first line of the error message, with numbers masked."""
    signature = F.trim(
        F.regexp_replace(F.substring_index("error_message", "\n", 1), "[0-9]+", "#")
    )
    return (
        failure_events(events_df)
        .groupBy(or_default(null_if_empty(signature), "(none)").alias("signature"))
        .agg(
            F.count_distinct("run_id").alias("runs"),
            F.count_distinct("job_name").alias("jobs"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
