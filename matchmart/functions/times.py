"""UTC time arithmetic that is independent of the session and system time zones."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

TimestampLike = str | datetime


def timestamp_literal(timestamp: TimestampLike) -> Column:
    """Create a timestamp literal from a datetime or ISO string, assuming UTC if it has no offset."""
    value = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return F.lit(value if value.tzinfo else value.replace(tzinfo=timezone.utc))


def utc_epoch_day(timestamp: Column | str) -> Column:
    """Return the number of UTC calendar days since 1970-01-01."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of `timestamp`."""
    return F.date_from_unix_date(utc_epoch_day(timestamp))


def utc_midnight(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the start of its UTC day."""
    return F.timestamp_seconds(
        utc_epoch_day(timestamp).cast("bigint") * SECONDS_PER_DAY
    )


def shift_timestamp(timestamp: Column | str, delta: timedelta) -> Column:
    """Shift `timestamp` by an exact duration; a day is always 24 hours."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + delta // timedelta(microseconds=1)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in whole seconds, rounded down."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.unix_seconds(F.timestamp_micros(micros))


def season_start_year(timestamp: Column | str) -> Column:
    """Return the start year of the season containing `timestamp`. Seasons start on 1 July at 00:00 UTC."""
    return F.year(F.add_months(utc_date(timestamp), -6))
