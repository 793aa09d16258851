"""UTC timestamp arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Regex components of an ISO-8601 timestamp.
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d{2}:\d{2})"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string, assuming UTC if it has no offset. Invalid input returns null."""
    normalized = (
        when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text
        )
        .when(
            text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"), concat(text, lit("Z"))
        )
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), concat(text, lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp_ltz")


def _floor_micros(timestamp: Column | str, unit: timedelta) -> Column:
    epoch_micros = unix_micros(timestamp)
    return epoch_micros - pmod(epoch_micros, lit(to_micros(unit)))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return timestamp_micros(_floor_micros(timestamp, HOUR))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        (_floor_micros(timestamp, DAY) / to_micros(DAY)).cast("int")
    )


def utc_hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return (pmod(unix_micros(timestamp), lit(to_micros(DAY))) / to_micros(HOUR)).cast(
        "int"
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing ``day``."""
    return date_sub(day, weekday(day))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add elapsed time to ``timestamp``. Unlike an interval, this ignores daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact elapsed time from ``start`` to ``end`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def time_between(
    start: Column | str, end: Column | str, unit: timedelta = SECOND
) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in ``unit``, including fractions."""
    return micros_between(start, end) / to_micros(unit)
