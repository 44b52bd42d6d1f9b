"""Publish time parsing and timestamp arithmetic in UTC.

All timestamps stay in ``timestamp_ntz``. Functions such as ``date_trunc`` and ``timestampdiff``
convert through the session time zone and shift timestamps that fall in one of its DST gaps.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def parse_publish_time(column: str) -> Column:
    """Parse a ``YYYY-MM-DDTHH:MM:SS[.ffffff]Z`` string as a timestamp.

    Returns null for any other format and for invalid dates, such as 30 February.
    """
    text = F.col(column)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def published_in(column: str, year: int) -> Column:
    """Check whether a publish time is valid and in ``year``. The prefix filter is pushed down to the file scan."""
    return (
        F.col(column).startswith(f"{year:04d}-")
        & parse_publish_time(column).isNotNull()
    )


def timestamp_lit(dt: datetime) -> Column:
    """Create a UTC timestamp literal. Plain ``lit`` would interpret the datetime in the system time zone."""
    utc_dt = dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt
    return F.lit(utc_dt.isoformat()).cast("timestamp_ntz")


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.call_function("div", timestamp - F.expr(_EPOCH), F.expr(_MICROSECOND))


def from_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def days_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional days."""
    return (to_micros(end) - to_micros(start)) / DAY


def floor_time(timestamp: Column, interval_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_micros`` since the Unix epoch."""
    return timestamp - F.expr(_MICROSECOND) * F.pmod(
        to_micros(timestamp), F.lit(interval_micros)
    )


def day_of(timestamp: Column) -> Column:
    """Return the date of a timestamp."""
    return timestamp.cast("date")


def month_of(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(timestamp), "month")


def month_number(date: Column) -> Column:
    """Return a month index that is consecutive across years."""
    return F.year(date) * 12 + F.month(date)
