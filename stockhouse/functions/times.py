"""Arithmetic and formatting helpers for timezone-naive UTC timestamps.

``date_trunc``, ``date_format`` and ``unix_micros`` depend on the session time zone.
These expressions do not, so results are the same on every cluster.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def parse_utc(text: str) -> datetime:
    """Parse an ISO string or stored cursor into a naive UTC datetime. Input without an offset is treated as UTC."""
    parsed = datetime.fromisoformat(text.replace(" +", "+").replace(" -", "-"))
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def moment(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal, or null for ``None``."""
    return F.lit(value and parse_utc(value.isoformat()).isoformat()).cast(
        "timestamp_ntz"
    )


def interval(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def whole_units_between(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of whole units from ``start`` to ``end``, truncated toward zero."""
    return F.call_function("div", end - start, interval(unit))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return whole_units_between(start, end, timedelta(seconds=1))


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return whole_units_between(start, end, timedelta(microseconds=1))


def epoch_micros(ts: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(moment(EPOCH), ts)


def period_number(ts: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window of the given duration that contains the timestamp."""
    return whole_units_between(moment(datetime.min), ts, duration)


def _truncate_to_day(ts: Column) -> Column:
    return ts.cast("date").cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return _truncate_to_day(ts) + F.make_dt_interval(hours=F.hour(ts))


def truncate_to_minute(ts: Column) -> Column:
    """Truncate the timestamp to the minute."""
    return _truncate_to_day(ts) + F.make_dt_interval(
        hours=F.hour(ts), mins=F.minute(ts)
    )


def week_start(ts: Column) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return F.trunc(ts.cast("date"), "week")


def within(ts: Column, start: datetime, end: datetime) -> Column:
    """Check whether the timestamp is in ``(start, end]``, half-open so that consecutive ranges do not overlap."""
    return (ts > moment(start)) & (ts <= moment(end))


def format_timestamp_micros(ts: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss.SSSSSS``, which preserves year 9999 for tools whose timestamps overflow."""
    text = ts.cast("string")
    return F.rpad(F.rpad(text, F.greatest(F.length(text), F.lit(20)), "."), 26, "0")


def format_timestamp_iso(ts: Column) -> Column:
    """Format as ISO 8601 with a UTC offset, including six fractional digits only when the fraction is nonzero."""
    return F.concat(
        F.translate(F.replace(format_timestamp_micros(ts), F.lit(".000000")), " ", "T"),
        F.lit("+00:00"),
    )
