"""Parse and validate the file names, headers and lines of the daily CSV drops."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    translate,
    when,
)

# Header characters that storage formats and SQL do not allow in column names.
_CHARS_TO_UNDERSCORE = "(). "
_CHARS_TO_REMOVE = "[];:{}"
_PERCENT_REPLACEMENT = "pct"

_DATED_NAME_PATTERN = r"\A\d\d-\d\d-(?!0000)\d{4}\.csv\z"
_DATED_NAME_LENGTH = len("dd-MM-yyyy.csv")

# An unterminated quote extends to the end of the line.
_QUOTED_TEXT_PATTERN = r'"[^"]*+"?'
_CSV_FIELD_PATTERN = rf',((?:[^,"]++|{_QUOTED_TEXT_PATTERN})*+)'


def parse_delivery_date(file_name: Column) -> Column:
    """Parse the date from a file name that exactly matches ``dd-MM-yyyy.csv``; return null otherwise."""
    return when(
        file_name.rlike(_DATED_NAME_PATTERN), parse_delivery_date_unchecked(file_name)
    )


def parse_delivery_date_unchecked(file_name: Column) -> Column:
    """Like :func:`parse_delivery_date`, but skip format validation so it is cheap enough to run per row."""
    day, month, year = (
        substring(file_name, start, length)
        for start, length in ((1, 2), (4, 2), (7, 4))
    )
    return concat_ws("-", year, month, day).try_cast("date")


def file_name_status(file_name: Column) -> Column:
    """Classify a file name as ``dated``, ``bad_name`` (resembles a daily drop but is invalid) or ``ignored``."""
    is_candidate = file_name.endswith(".csv") & (
        F.length(file_name) >= _DATED_NAME_LENGTH
    )
    return (
        when(parse_delivery_date(file_name).isNotNull(), "dated")
        .when(is_candidate, "bad_name")
        .otherwise("ignored")
    )


def header_fields(header_line: Column) -> Column:
    """Split a header into unquoted, untrimmed fields; an empty line yields an empty array."""
    prefixed = when(header_line != "", concat(lit(","), header_line)).otherwise("")
    return transform(regexp_extract_all(prefixed, lit(_CSV_FIELD_PATTERN), 1), _unquote)


def _unquote(field: Column) -> Column:
    inner_text = substring(field, 2, F.length(field) - 2)
    return when(field.like('"%"'), replace(inner_text, lit('""'), lit('"'))).otherwise(
        field
    )


def clean_name(raw_name: Column) -> Column:
    """Sanitize a column name for storage, e.g. ``Humidity(%)`` becomes ``Humidity_pct_``."""
    percent_replaced = replace(raw_name, lit("%"), lit(_PERCENT_REPLACEMENT))
    return translate(
        percent_replaced,
        _CHARS_TO_UNDERSCORE + _CHARS_TO_REMOVE,
        "_" * len(_CHARS_TO_UNDERSCORE),
    )


def clean_column_names(header_line: Column) -> Column:
    """Return the sanitized column names in header order."""
    return transform(header_fields(header_line), clean_name)


def normalize_column_names(header_line: Column) -> Column:
    """Return a header's column names as stored in Bronze: sanitized and lowercased."""
    return transform(clean_column_names(header_line), lower)


def field_count(line: Column) -> Column:
    """Count the fields in a CSV line as the number of commas outside double quotes, plus one."""
    return _count_occurrences(regexp_replace(line, _QUOTED_TEXT_PATTERN, ""), ",") + 1


def has_open_quote(line: Column) -> Column:
    """Return true if the line has an unterminated double quote."""
    return _count_occurrences(line, '"') % 2 == 1


def _count_occurrences(text: Column, ascii_character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(ascii_character)))
