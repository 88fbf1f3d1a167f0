"""Date and time functions for local wall-clock timestamps.

The feeds record local time followed by an offset that must not be applied: a ride at midnight on
1 January belongs to that date wherever the job runs. Times are therefore ``timestamp_ntz``, and
this module avoids ``date_trunc`` and ``unix_timestamp``, which depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalflow.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY

DAYPARTS = ("day", "night")
NIGHT_HOURS = (0, 1, 2, 3, 4, 5, 19, 20, 21, 22, 23)

# Position (1-based) and length of each part of a start time such as 2018-05-05T17:05:32.000+0200.
DATE_PARTS = {"year": (1, 4), "month": (6, 2), "day": (9, 2), "hour": (12, 8)}

_START_TIME_PATTERN = r"(?s)^(?!0000)\d{4}-\d\d-\d\d.(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_POLL_TIME_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?\z"
)
_MONTH_PATTERN = r"^\d{4}-(?:0[1-9]|1[0-2])-\d\d"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def date_parts(text: ColumnOrName) -> dict[str, Column]:
    """Split a start time into year, month, day and time of day (``hour``), without validation."""
    return {
        name: F.substring(text, *pos_and_len)
        for name, pos_and_len in DATE_PARTS.items()
    }


def parse_start(text: ColumnOrName) -> Column:
    """Parse a start time string; null if the date or time of day is invalid."""
    normalized = F.concat(
        F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8)
    )
    return F.when(
        as_column(text).rlike(_START_TIME_PATTERN), normalized.try_cast("timestamp_ntz")
    )


def parse_poll_time(text: Column) -> Column:
    """Parse a time like ``2018-01-09T06:35:39`` (up to six fractional digits); null if invalid."""
    return F.when(text.rlike(_POLL_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def has_valid_month(text: ColumnOrName) -> Column:
    """Check whether a string starts with a date that has a valid month. The day is not checked."""
    return as_column(text).rlike(_MONTH_PATTERN)


def hour_of_day(text: ColumnOrName) -> Column:
    """Extract the hour from an ``HH:mm:ss`` string; null unless it starts with two digits."""
    return F.when(
        as_column(text).rlike(r"^\d\d"), F.substring(text, 1, 2).try_cast("int")
    )


def is_night(hour: ColumnOrName) -> Column:
    """Check whether an hour falls at night (19:00 to 05:59)."""
    return as_column(hour).isin(*NIGHT_HOURS)


def daypart(hour: ColumnOrName) -> Column:
    """Classify an hour as ``day`` or ``night``; null if the hour is null."""
    return F.get(F.lit(list(DAYPARTS)), is_night(hour).cast("int"))


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Check whether a date or timestamp falls on a Saturday or Sunday."""
    return F.weekday(timestamp) >= 5


def year_month(timestamp: ColumnOrName) -> Column:
    """Format a date or timestamp as ``YYYYMM``."""
    return F.lpad((F.year(timestamp) * 100 + F.month(timestamp)).cast("string"), 6, "0")


def plus_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Add whole wall-clock seconds to a timestamp."""
    return as_column(timestamp) + F.lit(seconds).cast("interval second")


def to_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole wall-clock seconds since the 1970 epoch."""
    return (as_column(timestamp) - F.expr(_EPOCH)).cast("bigint")


def from_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`to_seconds`."""
    return plus_seconds(F.expr(_EPOCH), as_column(seconds))


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the ``bucket_seconds``-wide bucket that contains a timestamp."""
    return F.floor(to_seconds(timestamp) / bucket_seconds)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return from_seconds(time_bucket(timestamp, HOUR) * HOUR)
