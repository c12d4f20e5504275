"""Arithmetic on UTC timestamps stored as ``TIMESTAMP_NTZ``.

Spark's ``date_trunc`` and ``timestamp_diff`` convert through the session time zone and give wrong
results around daylight saving transitions. These functions are independent of that time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), _epoch())


def add_minutes(timestamp: Column, minutes: Column | int) -> Column:
    """Add the given number of minutes to a timestamp."""
    return F.timestamp_add("MINUTE", F.lit(minutes), timestamp)


def floor_to_interval(timestamp: Column, minutes: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``minutes`` since midnight."""
    minute_of_day = F.hour(timestamp) * 60 + F.minute(timestamp)
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return add_minutes(midnight, F.floor(minute_of_day / minutes) * minutes)


def micros_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole microseconds."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return micros_between(_epoch(), timestamp)


def from_utc_ntz(timestamp: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to a timezone-aware timestamp; inverts :func:`to_utc_ntz`."""
    return F.timestamp_micros(epoch_micros(timestamp))


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
