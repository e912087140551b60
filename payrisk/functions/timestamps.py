"""Timestamp parsing, date parts and elapsed time. All are epoch-based and independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# The platform's local time zone and the default as-of timestamp for recency.
LOCAL_ZONE = "Africa/Nairobi"
DEFAULT_SNAPSHOT = datetime(2025, 7, 2, 2, 13, tzinfo=UTC)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Validates the format only. Spark's cast then rejects invalid dates and offsets beyond 18 hours.
_START_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:Z|[+-]\d\d:[0-5]\d)\z"


def parse_start_time(column: str = "transaction_start_time") -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` followed by ``Z``, ``+HH:mm`` or ``-HH:mm``. Return null for anything else."""
    text = F.col(column)
    return F.when(text.rlike(_START_TIME), text.try_cast("timestamp_ltz"))


def utc_hour(timestamp: Column | str) -> Column:
    return (
        F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour_start(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def to_local_timestamp(timestamp: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert a timestamp to wall-clock time in ``zone``, as a ``timestamp_ntz`` with second precision."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = epoch + F.unix_seconds(timestamp).cast("interval second")
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_timestamp)


def elapsed_days(timestamp: Column | str, as_of: Column | datetime) -> Column:
    """Count the 24-hour periods from ``timestamp`` to ``as_of``, rounding toward negative infinity."""
    if isinstance(as_of, datetime):
        if as_of.tzinfo is None:
            raise ValueError("The snapshot needs a time zone")
        as_of = F.lit(as_of)
    return F.floor(
        (F.unix_micros(as_of) - F.unix_micros(timestamp))
        / (SECONDS_PER_DAY * 1_000_000)
    )
