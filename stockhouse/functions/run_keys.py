"""Cursor formatting and the run keys that make loads idempotent."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockhouse.functions.times import (
    interval,
    format_timestamp_iso,
    format_timestamp_micros,
)

# Profile cursors use Bangkok time (UTC+7) and start at local midnight on 1970-01-01.
CURSOR_OFFSET = timedelta(hours=7)
CURSOR_OFFSET_TEXT = "+0700"
INITIAL_CURSOR = datetime(1970, 1, 1) - CURSOR_OFFSET
PROFILE_KEY_PREFIX = "stg_user_"


def cursor_text(timestamp: Column) -> Column:
    """Format a UTC timestamp as a cursor string, such as ``2024-01-01 07:00:07.179575 +0700``."""
    return F.concat(
        format_timestamp_micros(timestamp + interval(CURSOR_OFFSET)),
        F.lit(f" {CURSOR_OFFSET_TEXT}"),
    )


def profile_run_key(cursor: Column) -> Column:
    """Build a filename-safe run key for the profile load that ends at the given cursor string."""
    return F.concat(F.lit(PROFILE_KEY_PREFIX), F.translate(cursor, " :+", "_"))


def delivery_run_key(prefix: str, modified_at: Column) -> Column:
    """Build the run key for a feed file delivery from its modification time."""
    return F.concat(F.lit(prefix), format_timestamp_iso(modified_at))
