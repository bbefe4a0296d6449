"""Timestamp arithmetic. Hours, days and weeks are in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` after truncating both to whole seconds, so 0.9 s to 1.1 s gives 1."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def raw_latency() -> Column:
    """Return whole seconds from record timestamp to processing time; negative if the producer's clock ran ahead."""
    return whole_seconds_between("injection_timestamp", "processing_timestamp")


def clamped_latency() -> Column:
    """Return the latency with negative values clamped to 0. Nulls are preserved."""
    latency = raw_latency()
    return F.when(latency < 0, 0).otherwise(latency)


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        period_number(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_monday(timestamp: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_date(timestamp), "week")


def parse_date_prefix(text: Column | str) -> Column:
    """Parse a leading yyyy-mm-dd date from a string. Return null if it is missing or invalid."""
    return F.regexp_extract(text, r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast(
        "date"
    )
