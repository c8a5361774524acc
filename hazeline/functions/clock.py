"""Conversions between Unix times, local timestamps and strings.

Spark's ``date_format``, ``date_trunc``, ``timestampdiff`` and ``to_timestamp`` convert a
``timestamp_ntz`` through the session time zone, which shifts times that fall in a DST gap. This
module avoids them so that results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazeline.schema import LOCAL_ZONE

HOUR = 3600
DAY = 24 * HOUR

# Range of Unix times that have a four-digit year in every time zone.
_EPOCH_SECONDS_RANGE = (-62135510400, 253402214399)
_DATE_REGEX = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_REGEX = r"\d\d:\d\d:\d\d"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_to_timestamp_ntz(seconds: Column) -> Column:
    """Convert seconds since the epoch to ``timestamp_ntz``."""
    return _epoch() + seconds.cast("interval second")


def timestamp_ntz_to_seconds(time: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since the epoch."""
    return (time - _epoch()).cast("long")


def to_utc_ntz(instant: Column) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def local_clock(seconds: Column, zone: str | Column = LOCAL_ZONE) -> Column:
    """Convert Unix time to a local timestamp in ``zone``, or null if it is out of range."""
    instant = F.timestamp_seconds(
        F.when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds)
    )
    return seconds_to_timestamp_ntz(F.unix_seconds(F.from_utc_timestamp(instant, zone)))


def local_date(seconds: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert Unix time to a local date in ``zone``."""
    return local_clock(seconds, zone).cast("date")


def unix_time(time: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert a local timestamp to Unix time. Ambiguous times resolve to the earlier instant."""
    return F.unix_seconds(
        F.to_utc_timestamp(F.timestamp_seconds(timestamp_ntz_to_seconds(time)), zone)
    )


def occurs_in(time: Column, zone: str = LOCAL_ZONE) -> Column:
    """Check whether a local time exists in ``zone``. Times in a DST gap do not."""
    local_ts = F.timestamp_seconds(timestamp_ntz_to_seconds(time))
    return F.from_utc_timestamp(F.to_utc_timestamp(local_ts, zone), zone) == local_ts


def day_bounds(day: Column, zone: str) -> tuple[Column, Column]:
    """Return the first and last Unix second of a date in a named time zone or fixed offset."""
    day_start = unix_time(day.cast("timestamp_ntz"), zone)
    next_day_start = unix_time(F.date_add(day, 1).cast("timestamp_ntz"), zone)
    return day_start, next_day_start - 1


def hours_since_epoch(time: Column) -> Column:
    """Return wall-clock hours since the epoch, treating every day as 24 hours."""
    return F.unix_date(time.cast("date")) * 24 + F.hour(time)


def hour_start(epoch_hour: Column) -> Column:
    """Convert wall-clock hours since the epoch to the timestamp at the start of that hour."""
    return _epoch() + epoch_hour.cast("interval hour")


def format_time(time: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring(time.cast("string"), 1, 19)


def format_day(time: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd``."""
    return time.cast("date").cast("string")


def parse_time(text: Column, separators: str = " ") -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``, returning null for invalid input.

    Any one character in ``separators`` may separate the date from the time.
    """
    pattern = rf"\A{_DATE_REGEX}[{separators}]{_TIME_REGEX}\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def extract_timestamp(text: Column) -> Column:
    """Extract the first full timestamp anywhere in a string, or null if there is none."""
    return parse_time(
        F.regexp_extract(text, f"{_DATE_REGEX}[ T]{_TIME_REGEX}", 0), " T"
    )


def parse_day(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd``, returning null for invalid input."""
    return F.when(text.rlike(rf"\A{_DATE_REGEX}\z"), text.try_cast("date"))
