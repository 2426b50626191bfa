"""Timestamp truncation and late-arrival checks, in UTC regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexitally.functions.columns import ColumnOrName

ALLOWED_DELAY = timedelta(hours=1)

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def arrived_late(
    written_at: ColumnOrName = "written_at",
    received_at: ColumnOrName = "received_at",
    allowed_delay: timedelta = ALLOWED_DELAY,
) -> Column:
    """Return true if a row was received more than ``allowed_delay`` after it was written."""
    delay = F.unix_micros(received_at) - F.unix_micros(written_at)
    return delay > allowed_delay // timedelta(microseconds=1)
