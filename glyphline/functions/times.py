"""Date and time helpers for ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.unix_micros(timestamp) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def utc_now() -> Column:
    """Return the query start time in UTC."""
    return to_utc(F.current_timestamp())


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return F.trunc(timestamp.cast("date"), "week")


def hour_start(timestamp: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed difference ``end - start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(24, 6)").cast("double")
