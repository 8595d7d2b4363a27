"""Notification templates and formatters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockhouse.functions.text import null_if_empty, or_default

# Recipients and their message filters depend on these exact labels and templates.
MATCH = "✅ MATCH"
MISSING_DATA = "⚠️ MISSING_DATA"
MISMATCH = "❌ MISMATCH"
STOCK_ALERT_TEMPLATE = (
    "⚠️ ALARM: Low Stock!\n"
    "--------------------\n"
    "📦 Product: %s\n"
    "🏭 Warehouse: %s\n"
    "📉 Qty: %s\n"
    "--------------------\n"
)
DISCREPANCY_TEMPLATE = "📦 %s (%s)\n   STG: %s | BRZ: %s | FCT: %s\n   Status: %s"

# Maximum number of characters of an error and a run id shown in a chat message.
MAX_ERROR_LENGTH = 500
RUN_ID_LENGTH = 8


def stock_status(
    staging_level: Column,
    log_level: Column,
    fact_level: Column,
    labels: tuple[str, str, str] = (MATCH, MISMATCH, MISSING_DATA),
) -> Column:
    """Classify the staging, change log and fact stock levels as a match, a mismatch or missing data."""
    match_label, mismatch_label, missing_label = labels
    return (
        F.when(
            staging_level.isNull() | log_level.isNull() | fact_level.isNull(),
            missing_label,
        )
        .when((staging_level == log_level) & (log_level == fact_level), match_label)
        .otherwise(mismatch_label)
    )


def format_stock_alert(
    product_name: Column, warehouse_name: Column, quantity: Column
) -> Column:
    """Format a low-stock alert, rendering null names as ``None``."""
    return F.format_string(
        STOCK_ALERT_TEMPLATE,
        or_default(product_name, "None"),
        or_default(warehouse_name, "None"),
        quantity,
    )


def format_discrepancy(
    names: list[Column], levels: list[Column], status: Column
) -> Column:
    """Format a reconciliation discrepancy from its product and warehouse names, three stock levels and status."""
    return F.format_string(
        DISCREPANCY_TEMPLATE,
        *(or_default(null_if_empty(name), "Unknown") for name in names),
        *(or_default(level, "NULL") for level in levels),
        status,
    )


def format_reconciliation_digest(
    total_count: Column,
    match_count: Column,
    error_count: Column,
    details: Column,
    omitted_count: Column,
) -> Column:
    """Format the daily digest from summary counts, an array of details and the number omitted, if any."""
    return F.concat_ws(
        "\n\n",
        F.format_string(
            "Stock reconciliation\nChecked: %s\nMatching: %s\nFailing: %s",
            total_count,
            match_count,
            error_count,
        ),
        details,
        F.when(omitted_count > 0, F.format_string("Not shown: %s more", omitted_count)),
    )


def shortage_digest(
    warehouse: Column,
    low_stock_count: Column,
    out_of_stock_count: Column,
    product_lines: Column,
) -> Column:
    """Format a warehouse's shortage counts, followed by the lines for its lowest-stock products."""
    title = F.format_string(
        "Low stock in %s: %s products, %s of them empty",
        warehouse,
        low_stock_count,
        out_of_stock_count,
    )
    return F.concat_ws("\n", title, product_lines)


def failure_fields(job: Column, run_id: Column, error: Column) -> dict[str, Column]:
    """Build the columns for a failed run: short run id, truncated error, truncation flag and message."""
    short_run_id = F.substring(run_id, 1, RUN_ID_LENGTH)
    error_text = F.substring(error, 1, MAX_ERROR_LENGTH)
    is_truncated = F.coalesce(F.length(error) > MAX_ERROR_LENGTH, F.lit(False))
    display_error = F.concat(
        or_default(error_text, "(no error message was recorded)"),
        F.when(is_truncated, " [cut short, see the run log]").otherwise(""),
    )
    return {
        "short_run_id": short_run_id,
        "error_text": error_text,
        "truncated": is_truncated,
        "message": F.format_string(
            "Job %s failed in run %s\n%s", job, short_run_id, display_error
        ),
    }


def format_failure_burst(job: Column, since: Column) -> Column:
    """Format a single notification for a burst of job failures."""
    return F.format_string(
        "Job %s has been failing since %s UTC", job, since.cast("string")
    )


def format_stuck_run(job: Column, run_id: Column, deadline: Column) -> Column:
    """Format the notification for a run that missed its deadline."""
    return F.format_string(
        "Run %s of job %s had not ended by %s UTC", run_id, job, deadline.cast("string")
    )


def format_delivery_failure(report: dict) -> str:
    """Explain why a delivery was not loaded into its history table, based on its load report."""
    if report["verdict"] == "stale":
        return (
            "Delivery {run_key} was not loaded, because a newer one already is".format(
                **report
            )
        )
    if report["bad_records"]:
        return "Delivery {run_key} was refused: {bad_records} of {records} records bad".format(
            **report
        )
    return "Delivery {run_key} was staged, but left out of the history because prices are missing".format(
        **report
    )


def push_payload(recipient: Column, body: Column) -> Column:
    """Build the JSON payload that pushes one text message to one recipient."""
    message = F.struct(F.lit("text").alias("type"), body.alias("text"))
    return F.to_json(
        F.struct(recipient.alias("to"), F.array(message).alias("messages"))
    )
