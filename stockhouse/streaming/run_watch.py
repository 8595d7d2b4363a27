"""Monitor scheduler events, which arrive in event-time order, for failed and stuck runs.

Previously seen runs are tracked in Spark's state store, so no micro-batch scans historical alerts or runs.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockhouse.functions import messages
from stockhouse.functions.times import interval, period_number
from stockhouse.jobs.failures import failure_alerts, failure_events, notify_failures
from stockhouse.operators.joins import lookup_join
from stockhouse.schemas import TERMINAL_STATUSES, RUN_KEY_COLUMNS
from stockhouse.sources.outbox import Outbox
from stockhouse.sources.scratch import materialize, materialize_with_metrics
from stockhouse.sources.sections import CURRENT
from stockhouse.sources.warehouse import Warehouse
from stockhouse.streaming import runner
from stockhouse.streaming.keyed_state import IS_FIRST_SEEN, with_first_seen_markers

BURST_GAP = timedelta(minutes=30)
TIME_LIMIT = timedelta(minutes=10)
RUNNING = "running"
ENDED = "ended"
STUCK = "stuck"


def alert_on_failures(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the stream that queues one message per failed run."""

    def process_batch(batch_df: DataFrame, run_key: str) -> None:
        alerts = failure_alerts(batch_df, is_new=F.bool_or(IS_FIRST_SEEN))
        notify_failures(warehouse, alerts.filter("is_new").drop("is_new"), run_key)

    marked_events = with_first_seen_markers(
        failure_events(events), ["run_id", "status"]
    )
    return runner.start(
        warehouse, "failure_alerts", marked_events, process_batch, every
    )


def sessionize_failures(
    latest_bursts: DataFrame, failures: DataFrame, gap: timedelta = BURST_GAP
) -> DataFrame:
    """Sessionize failures into bursts, extending each job's latest burst or starting new ones (``is_new``).

    Failures in the same time bucket of length ``gap`` always belong to one burst. Pre-aggregating them leaves
    at most one row per job and bucket, regardless of the failure rate.
    """
    buckets = failures.groupBy(
        "job_name", period_number(F.col("failed_at"), gap).alias("period")
    ).agg(
        F.min("failed_at").alias("first_failed_at"),
        F.max("failed_at").alias("last_failed_at"),
        F.count("*").alias("failed_runs"),
        F.lit(True).alias("is_new"),
    )
    partial_bursts = buckets.drop("period").unionByName(
        latest_bursts.drop("is_current").withColumn("is_new", F.lit(False))
    )
    job_window = Window.partitionBy("job_name").orderBy("first_failed_at")
    time_since_failure = F.col("first_failed_at") - F.max("last_failed_at").over(
        job_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    bursts = (
        partial_bursts.withColumn("opens", time_since_failure > interval(gap))
        .withColumn("burst", F.count_if("opens").over(job_window))
        .groupBy("job_name", "burst")
        .agg(
            F.min("first_failed_at").alias("first_failed_at"),
            F.max("last_failed_at").alias("last_failed_at"),
            F.sum("failed_runs").alias("failed_runs"),
            F.bool_and("is_new").alias("is_new"),
        )
    )
    return bursts.withColumn(
        "is_current", F.lead("burst").over(job_window).isNull()
    ).drop("burst")


def alert_on_bursts(
    warehouse: Warehouse,
    events: DataFrame,
    every: str | None = None,
    gap: timedelta = BURST_GAP,
) -> StreamingQuery:
    """Start the stream that maintains ``failure_bursts`` and queues one message when a burst begins."""
    bursts_table = warehouse.table("failure_bursts")

    def process_batch(batch_df: DataFrame, run_key: str) -> None:
        failures, metrics = materialize_with_metrics(
            _get_first_event_times(batch_df, "failed_at"), runs=F.count("*")
        )
        if not metrics["runs"]:
            return
        updated_bursts = sessionize_failures(
            bursts_table.read([CURRENT]), failures, gap
        )
        if bursts_table.rewrite(
            updated_bursts, run_key, [CURRENT], {"begun": F.count_if("is_new")}
        )["begun"]:
            body = messages.format_failure_burst(
                F.col("job_name"), F.col("first_failed_at")
            )
            Outbox(warehouse).post(
                bursts_table.written(run_key)
                .filter("is_new")
                .select(body.alias("body")),
                run_key,
            )

    return runner.start(
        warehouse,
        "failure_bursts",
        with_first_seen_markers(failure_events(events), RUN_KEY_COLUMNS),
        process_batch,
        every,
    )


def classify_runs(
    active_runs: DataFrame, events: DataFrame, limit: timedelta = TIME_LIMIT
) -> DataFrame:
    """Return the ``state`` of active and newly seen runs after applying the new events.

    A run is stuck once any event is later than its deadline and it did not end by then. Only event
    time is used, so a pause in the stream does not trigger an alert.
    """
    new_runs = _get_first_event_times(
        events.filter((F.col("status") == "STARTED") | F.col(IS_FIRST_SEEN)),
        "started_at",
    )
    tracked_runs = active_runs.drop("state").unionByName(
        new_runs.withColumn("deadline", F.col("started_at") + interval(limit))
    )
    terminal_events = (
        events.filter(F.col("status").isin(TERMINAL_STATUSES))
        .select(*RUN_KEY_COLUMNS, "event_time")
        .distinct()
    )
    on_time_runs = (
        lookup_join(terminal_events, tracked_runs, RUN_KEY_COLUMNS, "inner")
        .filter(F.col("event_time").between(F.col("started_at"), F.col("deadline")))
        .select(*RUN_KEY_COLUMNS, F.lit(True).alias("in_time"))
        .distinct()
    )
    is_overdue = F.col("deadline") < events.agg(F.max("event_time")).scalar()
    state = F.when(F.col("in_time"), ENDED).when(is_overdue, STUCK).otherwise(RUNNING)
    return tracked_runs.join(on_time_runs, RUN_KEY_COLUMNS, "left").select(
        *tracked_runs.columns, state.alias("state")
    )


def alert_on_stuck_runs(
    warehouse: Warehouse,
    events: DataFrame,
    every: str | None = None,
    limit: timedelta = TIME_LIMIT,
) -> StreamingQuery:
    """Start the stream that maintains ``watched_runs`` and queues one message per stuck run."""
    runs_table = warehouse.table("watched_runs")

    def process_batch(batch_df: DataFrame, run_key: str) -> None:
        classified_runs = classify_runs(
            runs_table.read([RUNNING]), materialize(batch_df), limit
        )
        is_stuck = F.col("state") == STUCK
        if runs_table.rewrite(
            classified_runs, run_key, [RUNNING], {"stuck": F.count_if(is_stuck)}
        )["stuck"]:
            body = messages.format_stuck_run(
                *map(F.col, (*RUN_KEY_COLUMNS, "deadline"))
            )
            Outbox(warehouse).post(
                runs_table.written(run_key).filter(is_stuck).select(body.alias("body")),
                run_key,
            )

    marked_events = with_first_seen_markers(
        events.drop("error_message"),
        RUN_KEY_COLUMNS,
        counts=F.col("status") == "STARTED",
    )
    return runner.start(warehouse, "stuck_runs", marked_events, process_batch, every)


def _get_first_event_times(events: DataFrame, output_column: str) -> DataFrame:
    """Return the earliest event time of each run that has a first-seen marker in these events."""
    runs = events.groupBy(*RUN_KEY_COLUMNS).agg(
        F.min("event_time").alias(output_column),
        F.bool_or(IS_FIRST_SEEN).alias(IS_FIRST_SEEN),
    )
    return runs.filter(IS_FIRST_SEEN).drop(IS_FIRST_SEEN)
