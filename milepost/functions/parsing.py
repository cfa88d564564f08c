"""Parse timestamps and numbers from report strings. Invalid input yields null and never fails a job.

Spark's built-in casts are too lenient for this feed: they accept ``61F`` as 61 and ``2023`` as a
timestamp. Each parser therefore validates the format first. None depends on the session's time zone,
ANSI mode or time parser policy.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    ltrim,
    rlike,
    substring,
    substring_index,
    trim,
    when,
)

_TIMESTAMP_PATTERN = r"\A *(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,9})? *\z"
_NUMBER_PATTERN = r"\A *[+-]?(?:\d++\.?\d*|\.\d+) *\z"
_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def parse_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a timestamp without time zone, dropping fractional seconds."""
    whole_seconds = substring(ltrim(text), 1, _TIMESTAMP_LENGTH)
    return when(
        rlike(text, lit(_TIMESTAMP_PATTERN)), whole_seconds.try_cast("timestamp_ntz")
    )


def parse_date(text: Column | str) -> Column:
    """Extract the date from a timestamp string; return null unless the entire timestamp is valid."""
    return parse_time(text).cast("date")


def parse_number(text: Column | str, sql_type: str = "double") -> Column:
    """Parse a decimal number with an optional sign and fractional part."""
    return when(rlike(text, lit(_NUMBER_PATTERN)), trim(text).try_cast(sql_type))


def parse_integer(text: Column | str) -> Column:
    """Parse a decimal number and truncate it toward zero; return null on 32-bit overflow."""
    integer_part = substring_index(trim(text), ".", 1)
    value = when(integer_part.isin("", "+", "-"), 0).otherwise(
        integer_part.try_cast("int")
    )
    return when(rlike(text, lit(_NUMBER_PATTERN)), value)
