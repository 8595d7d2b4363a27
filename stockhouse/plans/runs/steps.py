"""Previews of the failure notifications. Nothing is queued."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockhouse.functions.messages import failure_fields, push_payload
from stockhouse.jobs.failures import failure_alerts, failure_events
from stockhouse.sources.warehouse import Warehouse, read_table


def format_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failure event with its formatted notification message."""
    failures = failure_events(read_table(spark, data_dir, "run_events"))
    fields = failure_fields(F.col("job_name"), F.col("run_id"), F.col("error_message"))
    return failures.select(
        "run_id", "job_name", "event_time", "error_message"
    ).withColumns(fields)


def notification_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON payload that would be sent for each failed run."""
    alerts = failure_alerts(read_table(spark, data_dir, "run_events"))
    return alerts.select(
        "run_id",
        push_payload(F.lit(Warehouse.recipient), F.col("message")).alias("payload"),
    )
