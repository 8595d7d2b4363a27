"""Alerts and notifications for failed job runs."""

from datetime import datetime
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockhouse.functions.messages import failure_fields
from stockhouse.functions.text import or_default
from stockhouse.functions.times import moment
from stockhouse.operators.groups import first_per_key
from stockhouse.session import run_concurrently
from stockhouse.sources.outbox import Outbox
from stockhouse.sources.scratch import materialize_with_metrics
from stockhouse.sources.warehouse import Warehouse


def failure_events(events: DataFrame) -> DataFrame:
    """Filter to failure events. A run may have more than one."""
    return events.filter(F.col("status") == "FAILURE")


def failure_alerts(events: DataFrame, **aggregates: Column) -> DataFrame:
    """Build one alert per failed run, with optional aggregates over its failure events.

    Uses the earliest failure event (null timestamps last), preferring one with an error message on ties.
    """
    failures = failure_events(events).withColumns(
        {"untimed": F.isnull("event_time"), "silent": F.isnull("error_message")}
    )
    order_by = ["untimed", "event_time", "job_name", "silent", "error_message"]
    fields = failure_fields(F.col("job_name"), F.col("run_id"), F.col("error_message"))
    first_failures = first_per_key(
        failures, ["run_id"], order_by, **aggregates
    ).withColumns(fields)
    return first_failures.select(
        "run_id",
        "job_name",
        F.col("event_time").alias("failed_at"),
        *fields,
        *aggregates,
    )


def notify_failures(warehouse: Warehouse, alerts: DataFrame, run_key: str) -> None:
    """Store the alerts and queue a message for each, keyed by run ID. Writes nothing if there are no alerts."""
    alerts, metrics = materialize_with_metrics(alerts, alerts=F.count("*"))
    if metrics["alerts"]:
        messages = alerts.select(
            F.col("run_id").alias("message_id"), F.col("message").alias("body")
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table("failure_alerts").append(alerts, run_key),
            lambda: Outbox(warehouse).post(messages, run_key),
        )


def record_run(
    warehouse: Warehouse,
    job: str,
    status: str,
    clock: datetime,
    run_key: str,
    error: str | None = None,
) -> None:
    """Append an event to ``run_events`` for one of this library's jobs. The run ID is derived from the run key."""
    events = warehouse.table("run_events")
    run_id = str(uuid5(NAMESPACE_URL, run_key))
    event = events.row(
        run_id=run_id,
        job_name=job,
        status=status,
        error_message=error,
        event_time=moment(clock),
    )
    events.append(event, run_key)


def report_failure(
    warehouse: Warehouse, job: str, clock: datetime, error: Exception
) -> None:
    """Record a failed job attempt and queue its notification. Each attempt is recorded as a separate run."""
    attempt_key = f"{job}/{clock.isoformat()}/failed/{uuid4()}"
    record_run(
        warehouse,
        job,
        "FAILURE",
        clock,
        attempt_key,
        f"{type(error).__name__}: {error}",
    )
    notify_failures(
        warehouse,
        failure_alerts(warehouse.table("run_events").written(attempt_key)),
        attempt_key,
    )


def full_error_messages(events: DataFrame) -> DataFrame:
    """Build one outbox message per failed run with its first error, untruncated, for ticketing systems."""
    candidates = failure_events(events).select(
        F.col("run_id").alias("message_id"),
        "event_time",
        or_default(F.col("error_message"), "").alias("body"),
    )
    return first_per_key(candidates, ["message_id"], ["event_time", "body"]).drop(
        "event_time"
    )
