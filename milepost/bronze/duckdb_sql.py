"""Reference implementations of the Bronze queries in DuckDB SQL."""

from milepost.functions.duckdb_sql import (
    clean_column_name_sql,
    parse_date_sql,
    parse_delivery_date_sql,
    split_fields_sql,
    union_over_columns,
    normalize_column_names_sql,
)
from milepost.schemas import REPORT_COLUMNS

DATED_FILES = f"""(
    SELECT *, {parse_delivery_date_sql("file_name")} AS situation_date, {normalize_column_names_sql("header_line")} AS names
    FROM drop_files WHERE {parse_delivery_date_sql("file_name")} IS NOT NULL
)"""

SOURCE_FILE_DISCOVERY = f"""
WITH files AS (SELECT file_name, {parse_delivery_date_sql("file_name")} AS day FROM drop_files)
SELECT file_name,
    CASE WHEN file_name NOT LIKE '%.csv' OR length(file_name) < 14 THEN 'ignored'
         WHEN day IS NULL THEN 'bad_name' ELSE 'dated' END AS status,
    day AS situation_date,
    CAST(nullif((SELECT count(*) FROM files earlier WHERE earlier.day <= f.day), 0) AS INTEGER) AS load_order,
    strftime(day, '%Y/%m/%d') AS folder,
    if(day IS NULL, NULL, day IN (SELECT situation_date FROM bronze_accidents)) AS already_loaded,
    (SELECT count(*) FROM drop_lines l WHERE l.file_name = f.file_name) AS n_lines
FROM files f
"""

HEADER_NAME_CLEANING = f"""
WITH headers AS (SELECT file_name, {split_fields_sql("header_line")} AS fields FROM drop_files),
names AS (SELECT file_name, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS raw_name FROM headers)
SELECT file_name, CAST(column_no AS INTEGER) AS column_no, raw_name, {clean_column_name_sql("raw_name")} AS clean_name,
    count(*) OVER (PARTITION BY file_name, lower({clean_column_name_sql("raw_name")})) > 1 AS collides
FROM names
"""

HEADER_DRIFT_CHECK = f"""
WITH files AS {DATED_FILES},
based AS (SELECT file_name, names, (SELECT arg_min(names, situation_date) FROM files) AS base FROM files),
compared AS (
    SELECT *,
        list_filter(base, lambda n: NOT list_contains(names, n)) AS lacking,
        list_filter(names, lambda n: NOT list_contains(base, n)) AS further,
        list_filter(base, lambda n, i: list_contains(names, n) AND list_position(base, n) = i) AS in_base_order,
        list_filter(names, lambda n, i: list_contains(base, n) AND list_position(names, n) = i) AS in_own_order
    FROM based
)
SELECT file_name,
    coalesce(array_to_string(list_sort(list_distinct(lacking)), ','), '') AS missing,
    coalesce(array_to_string(list_sort(list_distinct(further)), ','), '') AS added,
    in_base_order != in_own_order AS reordered,
    len(lacking) = 0 AND len(further) = 0 AND len(list_distinct(names)) = len(names) AS unionable
FROM compared
"""


def _field_count_sql(line: str) -> str:
    unquoted = f"""array_to_string(list_filter(string_split({line}, '"'), lambda part, i: i % 2 = 1), '')"""
    return f"CAST(len(string_split({unquoted}, ',')) AS INTEGER)"


CSV_LINE_VALIDATION = f"""
WITH counted AS (
    SELECT *, {_field_count_sql("line_text")} AS n_fields, {_field_count_sql("header_line")} AS n_expected
    FROM drop_lines JOIN {DATED_FILES} USING (file_name) WHERE trim(line_text, ' ') != ''
)
SELECT line_id, file_name,
    CASE WHEN line_text = header_line THEN 'repeated_header'
         WHEN len(string_split(line_text, '"')) % 2 = 0 THEN 'open_quote'
         WHEN n_fields < n_expected THEN 'too_few_fields'
         WHEN n_fields > n_expected THEN 'too_many_fields' END AS problem,
    n_fields, n_expected, line_text
FROM counted WHERE problem IS NOT NULL
"""

BRONZE_AS_OF_SNAPSHOT = (
    "SELECT * FROM bronze_accidents WHERE situation_date <= DATE '2023-09-30'"
)


def _pairs_per_condition_sql(table: str) -> str:
    return f"""(
        SELECT w.weather_condition, count(*) AS n FROM {table} a JOIN {table} w USING (id)
        WHERE a.start_time || a.end_time || a.start_lat || a.start_lng IS NOT NULL
            AND w.start_time || w.temperature_f_ || w.humidity_pct_ IS NOT NULL
        GROUP BY ALL
    )"""


CUMULATIVE_DOUBLE_COUNT_AUDIT = f"""
WITH doubled AS (
    SELECT * FROM bronze_accidents
    UNION ALL
    SELECT * FROM bronze_accidents WHERE situation_date < (SELECT max(situation_date) FROM bronze_accidents)
)
SELECT p.weather_condition, p.n AS nb_plain, c.n AS nb_cumulative, c.n / p.n AS inflation
FROM {_pairs_per_condition_sql("bronze_accidents")} p
JOIN {_pairs_per_condition_sql("doubled")} c ON p.weather_condition IS NOT DISTINCT FROM c.weather_condition
"""

DAILY_DELIVERY_REPORT = f"""
WITH lagged AS (
    SELECT id, situation_date, situation_date - {parse_date_sql("start_time")} AS lag,
        min(situation_date) OVER (PARTITION BY id) AS first_day
    FROM bronze_accidents
),
days AS (
    SELECT situation_date, count(*) AS n_rows, count(DISTINCT id) FILTER (first_day = situation_date) AS n_new_ids,
        count(*) - count(lag) AS n_undated, count(*) FILTER (lag > 1) AS n_late,
        avg(lag) AS avg_lag_days, CAST(max(lag) AS INTEGER) AS max_lag_days
    FROM lagged GROUP BY situation_date
)
SELECT situation_date, n_rows, n_new_ids,
    CAST(sum(n_rows) OVER (ORDER BY situation_date) AS BIGINT) AS total_rows,
    CAST(sum(n_new_ids) OVER (ORDER BY situation_date) AS BIGINT) AS total_ids,
    n_undated, n_late, avg_lag_days, max_lag_days
FROM days
"""

BRONZE_COLUMN_PROFILE = union_over_columns(
    """
    WITH top AS (
        SELECT <name> AS value, count(*) AS n FROM bronze_accidents WHERE <name> IS NOT NULL
        GROUP BY ALL ORDER BY n DESC, value LIMIT 1
    )
    SELECT '<name>' AS column_name, count(*) - count(<name>) AS n_null, count(DISTINCT <name>) AS n_distinct,
        CAST(max(length(<name>)) AS INTEGER) AS max_length,
        (SELECT value FROM top) AS top_value, coalesce((SELECT n FROM top), 0) AS top_count
    FROM bronze_accidents
    """,
    REPORT_COLUMNS,
)
