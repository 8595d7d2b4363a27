"""Failure notifications and reports on scheduled job runs."""

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockhouse.analytics import runs
from stockhouse.functions.times import moment
from stockhouse.jobs.failures import full_error_messages
from stockhouse.sources.outbox import ACCEPTED_STATUS, Outbox, Sender, make_log_sender
from stockhouse.sources.warehouse import Warehouse, read_table
from stockhouse.streaming.catalog import STREAMS
from stockhouse.streaming.run_watch import STUCK

FIRST_DISPATCH = datetime(2024, 1, 29)


def notification_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox after two runs with overlapping input enqueue the full error messages and log them."""
    outbox = Outbox(Warehouse.temporary(spark))
    events = read_table(spark, data_dir, "run_events")
    for run_key, batch in (
        ("first", events.filter(F.col("event_time") < moment(FIRST_DISPATCH))),
        ("second", events),
    ):
        outbox.offer(full_error_messages(batch), run_key)
        outbox.deliver(make_log_sender())
    return outbox.messages.read()


def notification_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain an outbox of full error messages twice to a mock flaky endpoint and return each attempt's receipt."""
    outbox = Outbox(Warehouse.temporary(spark))
    outbox.offer(
        full_error_messages(read_table(spark, data_dir, "run_events")), "errors"
    )
    for failing_prefixes in (("0", "1", "2", "3"), ()):
        outbox.deliver(_make_flaky_sender(failing_prefixes))
    return outbox.receipts.read()


def failure_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one notification per failed run."""
    return (
        STREAMS["failure-alerts"]
        .backfill(Warehouse.temporary(spark), data_dir)
        .read("failure_alerts")
    )


def failure_burst_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each job's failures into bursts, with one notification per burst."""
    warehouse = STREAMS["failure-bursts"].backfill(Warehouse.temporary(spark), data_dir)
    return warehouse.read("failure_bursts").drop("is_current")


def stuck_run_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that did not finish within ten minutes."""
    monitored_runs = (
        STREAMS["stuck-runs"]
        .backfill(Warehouse.temporary(spark), data_dir)
        .read("watched_runs")
    )
    return monitored_runs.filter(F.col("state") == STUCK).drop("state")


def job_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run outcomes and durations per job and day."""
    return runs.daily_job_health(read_table(spark, data_dir, "run_events"))


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's outages and their durations."""
    return runs.find_failure_incidents(read_table(spark, data_dir, "run_events"))


def failure_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures by error message signature."""
    return runs.group_failures_by_signature(read_table(spark, data_dir, "run_events"))


def _make_flaky_sender(failing_prefixes: tuple[str, ...]) -> Sender:
    """Build a mock sender that raises ConnectionError for the given ID prefixes and rejects empty or oversized text."""

    def send(message_id: str, payload: str) -> tuple[int, str]:
        if message_id.startswith(failing_prefixes):
            raise ConnectionError("connection lost")
        body = json.loads(payload)["messages"][0]["text"]
        if not body:
            return 400, f"ข้อความว่าง: {message_id}"
        return (
            (413, f"too long: {len(body)}")
            if len(body) > 1000
            else (ACCEPTED_STATUS, "")
        )

    return send
