"""Building blocks for the ``duckdb_sql`` modules.

Those modules say what each query returns in the plainest SQL, with no thought for scale. The tests
run them in DuckDB and compare.
"""

from collections.abc import Sequence

from milepost.schemas import MEASURES

ACCIDENT_WEATHER_PAIRS = """(
    SELECT a.*, w.* EXCLUDE (id, start_time)
    FROM silver_accidents a JOIN silver_weather w ON a.id = w.id
)"""


def parse_timestamp_sql(text: str) -> str:
    """The time in a text, without its fraction; null if unreadable."""
    pattern = r" *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})? *"
    return f"""(CASE WHEN regexp_full_match({text}, '{pattern}') AND trim({text}, ' ') >= '0001'
        THEN try_strptime(left(trim({text}, ' '), 19), '%Y-%m-%d %H:%M:%S') END)"""


def parse_date_sql(text: str) -> str:
    """The date of the time in a text."""
    return f"CAST({parse_timestamp_sql(text)} AS DATE)"


def parse_number_sql(text: str, sql_type: str = "DOUBLE") -> str:
    """The decimal number in a text; null if unreadable."""
    return rf"""(CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+) *')
        THEN TRY_CAST(trim({text}) AS {sql_type}) END)"""


def parse_integer_sql(text: str) -> str:
    """The number in a text cut toward zero; null beyond 32 bits."""
    return f"TRY_CAST(trunc({parse_number_sql(text, 'DECIMAL(38, 24)')}) AS INTEGER)"


def parse_delivery_date_sql(file_name: str) -> str:
    """The day in a well-formed drop's name."""
    return rf"""(CASE WHEN regexp_full_match({file_name}, '\d\d-\d\d-\d{{4}}\.csv')
        THEN CAST(try_strptime({file_name}, '%d-%m-%Y.csv') AS DATE) END)"""


def split_fields_sql(line: str) -> str:
    """The list of a CSV line's unquoted fields; empty for an empty line."""
    return f"""list_transform(
        regexp_extract_all(if({line} = '', '', ',' || {line}), ',((?:[^,"]|"[^"]*"?)*)', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field))"""


def clean_column_name_sql(name: str) -> str:
    """A header name made storable."""
    return rf"regexp_replace(regexp_replace(replace({name}, '%', 'pct'), '[(). ]', '_', 'g'), '[\[\];:{{}}]', '', 'g')"


def normalize_column_names_sql(header_line: str) -> str:
    """The list of a header's cleaned names in lower case."""
    return f"list_transform({split_fields_sql(header_line)}, lambda name: lower({clean_column_name_sql('name')}))"


def union_over_columns(template: str, names: Sequence[str] = MEASURES) -> str:
    """The union of a statement over several columns, for each of which ``<name>`` stands."""
    return "\nUNION ALL\n".join(
        f"({template.replace('<name>', name)})" for name in names
    )
