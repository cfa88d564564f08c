"""Wall-clock arithmetic, independent of time zones and daylight saving time."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_format, expr, lit, weekday

from milepost.functions.parsing import parse_time

SECONDS_PER_HOUR = 3600
DAY = 24 * SECONDS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to wall-clock seconds since 1970-01-01."""
    return (timestamp - expr(_EPOCH)).cast("long")


def from_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`to_seconds`."""
    return expr(_EPOCH) + seconds.cast("interval second")


def clearance_seconds() -> Column:
    """Return ``end_time - start_time`` in seconds; may be negative, and is null if either cannot be parsed."""
    return (parse_time("end_time") - parse_time("start_time")).cast("long")


def weekday_name(date: Column | str) -> Column:
    """Return the English weekday name, such as ``Monday``."""
    return date_format(date, "EEEE")


def is_weekend(date: Column | str) -> Column:
    """Return true for Saturday and Sunday, and false otherwise, including for a null date."""
    return coalesce(weekday(date) >= 5, lit(False))
