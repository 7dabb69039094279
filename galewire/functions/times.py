"""Timestamp and interval functions that use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_format,
    date_from_unix_date,
    expr,
    least,
    lit,
    pmod,
    sequence,
    timestamp_add,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Time slots wrap around after this many days, which caps the slot count for open-ended intervals.
_SLOT_CYCLE = 512


def epoch_bucket(timestamp: Column | str, bucket_micros: int) -> Column:
    """Return the microseconds since the Unix epoch, floor-divided by ``bucket_micros``."""
    micros = unix_micros(timestamp)
    return call_function(
        "div", micros - pmod(micros, lit(bucket_micros)), lit(bucket_micros)
    )


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(epoch_bucket(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month as ``yyyy-MM``."""
    return date_format(utc_date(timestamp), "yyyy-MM")


def hour_start(timestamp: Column | str) -> Column:
    return timestamp_micros(epoch_bucket(timestamp, HOUR) * HOUR)


def format_utc(timestamp: str) -> Column:
    """Format a timestamp as :data:`TIME_FORMAT` in UTC, truncating fractional seconds."""
    seconds = epoch_bucket(timestamp, 1_000_000)
    return timestamp_add("SECOND", seconds, expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
        "string"
    )


def parse_utc(text: Column) -> Column:
    """Parse a :data:`TIME_FORMAT` string as a UTC timestamp. Return null for any other input."""
    matches_format = text.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return when(matches_format, concat(text, lit("Z")).try_cast("timestamp"))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / MINUTE


def time_slot(timestamp: Column | str) -> Column:
    """Return an equi-join key that appears in :func:`time_slots_between` for any interval containing the timestamp."""
    return pmod(epoch_bucket(timestamp, DAY), lit(_SLOT_CYCLE))


def time_slots_between(start: str, end: str) -> Column:
    """Return the distinct time slots spanned by an interval. Assumes ``end`` is after ``start``."""
    first_day = epoch_bucket(start, DAY)
    last_day = least(epoch_bucket(end, DAY), first_day + _SLOT_CYCLE - 1)
    return transform(
        sequence(first_day, last_day), lambda day: pmod(day, lit(_SLOT_CYCLE))
    )
