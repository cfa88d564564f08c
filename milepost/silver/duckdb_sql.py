"""DuckDB SQL reference implementations of the Silver queries."""

from milepost.functions.duckdb_sql import (
    parse_date_sql,
    union_over_columns,
    parse_integer_sql,
    parse_number_sql,
    parse_timestamp_sql,
)
from milepost.schemas import MEASURES, REPORT_COLUMNS

_TYPED_ACCIDENTS = f"""(
    SELECT id, {parse_integer_sql("b.severity")} AS severity, start_time, end_time, start_lat, start_lng,
        city, state, country, timezone, {parse_number_sql("b.distance_mi_")} AS distance_mi_,
        {parse_date_sql("start_time")} AS event_date, situation_date
    FROM bronze_accidents b WHERE start_time || end_time || start_lat || start_lng IS NOT NULL
)"""

SILVER_ACCIDENTS_BUILD = f"SELECT * EXCLUDE (situation_date) FROM {_TYPED_ACCIDENTS}"

_TYPED_MEASURES = ", ".join(
    f"{parse_number_sql('b.' + name)} AS {name}" for name in MEASURES
)

SILVER_WEATHER_BUILD = f"""
SELECT id, {parse_date_sql("b.start_time")} AS start_time, {_TYPED_MEASURES}, weather_condition
FROM bronze_accidents b WHERE b.start_time || b.temperature_f_ || b.humidity_pct_ IS NOT NULL
"""


def _refresh_counts_sql(table: str, source_query: str, date_column: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM bronze_accidents) AS rows_in, count(*) AS rows_kept,
        (SELECT count(*) FROM bronze_accidents) - count(*) AS rows_dropped,
        count(DISTINCT id) AS n_ids, count(*) - count({date_column}) AS n_undated
    FROM ({source_query})
    """


SILVER_REFRESH = f"""
{_refresh_counts_sql("silver_accidents", SILVER_ACCIDENTS_BUILD, "event_date")}
UNION ALL
{_refresh_counts_sql("silver_weather", SILVER_WEATHER_BUILD, "start_time")}
"""


def _rejects_sql(target: str, *required_columns: str) -> str:
    missing_name_exprs = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in required_columns
    )
    return f"""
    SELECT '{target}' AS target, id, situation_date, city, concat_ws(',', {missing_name_exprs}) AS missing_columns
    FROM bronze_accidents WHERE {" || ".join(required_columns)} IS NULL
    """


SILVER_REJECT_QUARANTINE = f"""
{_rejects_sql("silver_accidents", "start_time", "end_time", "start_lat", "start_lng")}
UNION ALL
{_rejects_sql("silver_weather", "start_time", "temperature_f_", "humidity_pct_")}
"""


def _cast_failures_sql(cast_expr: str, *columns: str) -> str:
    template = f"""
    SELECT '<name>' AS column_name, <name> AS raw_text, count(*) AS n_rows,
        min(situation_date) AS first_seen, max(situation_date) AS last_seen
    FROM bronze_accidents WHERE <name> IS NOT NULL AND {cast_expr} IS NULL GROUP BY <name>
    """
    return union_over_columns(template, columns)


SILVER_CAST_FAILURES = f"""
{_cast_failures_sql(parse_timestamp_sql("<name>"), "start_time", "end_time")}
UNION ALL
{_cast_failures_sql(parse_integer_sql("<name>"), "severity")}
UNION ALL
{_cast_failures_sql(parse_number_sql("<name>"), "start_lat", "start_lng", "distance_mi_", *MEASURES)}
"""


def _plausibility_check_sql(table: str, check_name: str, condition: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{check_name}' AS fault, count(is_faulty) AS n_checked,
        count(*) FILTER (is_faulty) AS n_faulty, min(id) FILTER (is_faulty) AS example_id,
        n_faulty / nullif(n_checked, 0) AS faulty_share
    FROM (SELECT id, {condition} AS is_faulty FROM {table})
    """


_START = parse_timestamp_sql("start_time")
_END = parse_timestamp_sql("end_time")
_LAT = parse_number_sql("start_lat")
_LNG = parse_number_sql("start_lng")

SILVER_PLAUSIBILITY_REPORT = " UNION ALL ".join(
    [
        _plausibility_check_sql(
            "silver_accidents", "severity_off_scale", "severity NOT BETWEEN 1 AND 4"
        ),
        _plausibility_check_sql(
            "silver_accidents", "end_not_after_start", f"{_END} <= {_START}"
        ),
        _plausibility_check_sql(
            "silver_accidents", "open_over_a_day", f"{_END} > {_START} + INTERVAL 1 DAY"
        ),
        _plausibility_check_sql(
            "silver_accidents", "negative_distance", "distance_mi_ < 0"
        ),
        _plausibility_check_sql(
            "silver_accidents",
            "position_off_globe",
            f"abs({_LAT}) > 90 OR abs({_LNG}) > 180",
        ),
        _plausibility_check_sql(
            "silver_accidents", "position_at_zero", f"{_LAT} = 0 AND {_LNG} = 0"
        ),
        _plausibility_check_sql(
            "silver_weather",
            "temperature_f_out_of_range",
            "temperature_f_ NOT BETWEEN -80 AND 140",
        ),
        _plausibility_check_sql(
            "silver_weather",
            "humidity_pct_out_of_range",
            "humidity_pct_ NOT BETWEEN 0 AND 100",
        ),
        _plausibility_check_sql(
            "silver_weather",
            "visibility_mi_out_of_range",
            "visibility_mi_ NOT BETWEEN 0 AND 100",
        ),
        _plausibility_check_sql(
            "silver_weather",
            "wind_speed_mph_out_of_range",
            "wind_speed_mph_ NOT BETWEEN 0 AND 200",
        ),
    ]
)

ACCIDENT_LATEST_VERSION = """
SELECT id, situation_date, end_time, severity, start_time, distance_mi_, city, state, weather_condition,
    count(*) OVER (PARTITION BY id) AS n_deliveries, min(situation_date) OVER (PARTITION BY id) AS first_delivered
FROM bronze_accidents WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY situation_date DESC, end_time DESC NULLS LAST, severity DESC NULLS LAST, start_time DESC NULLS LAST,
        distance_mi_ DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, weather_condition DESC NULLS LAST
) = 1
"""

ACCIDENT_SEVERITY_HISTORY = f"""
WITH graded AS (SELECT id, situation_date, {parse_integer_sql("severity")} AS grade FROM bronze_accidents),
daily AS (
    SELECT id, situation_date, max(grade) AS severity
    FROM graded WHERE id IS NOT NULL AND grade IS NOT NULL GROUP BY ALL
),
changes AS (
    SELECT * FROM daily QUALIFY severity IS DISTINCT FROM lag(severity) OVER (PARTITION BY id ORDER BY situation_date)
)
SELECT id, CAST(row_number() OVER days AS INTEGER) AS version_no, severity, situation_date AS valid_from,
    lead(situation_date) OVER days AS valid_to, lead(situation_date) OVER days IS NULL AS is_current
FROM changes WINDOW days AS (PARTITION BY id ORDER BY situation_date)
"""

ACCIDENT_FIELD_CORRECTIONS = union_over_columns(
    """
    SELECT '<name>' AS column_name, count(*) AS n_redelivered, count(*) FILTER (n_values > 1) AS n_corrected,
        n_corrected / nullif(n_redelivered, 0) AS corrected_share
    FROM (
        SELECT count(DISTINCT [<name>]) AS n_values
        FROM bronze_accidents WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    )
    """,
    REPORT_COLUMNS[1:],
)

SILVER_ACCIDENTS_UPSERT = f"""
WITH winners AS (
    SELECT * EXCLUDE (situation_date) FROM {_TYPED_ACCIDENTS} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY situation_date DESC, severity DESC NULLS LAST, start_time DESC, end_time DESC, start_lat DESC,
            start_lng DESC, city DESC NULLS LAST, state DESC NULLS LAST, country DESC NULLS LAST,
            timezone DESC NULLS LAST, distance_mi_ DESC NULLS LAST
    ) = 1
)
SELECT *, if(EXISTS (FROM silver_accidents s WHERE s.id = w.id), 'updated', 'inserted') AS action FROM winners w
UNION ALL
SELECT *, 'kept' FROM silver_accidents s WHERE NOT EXISTS (FROM winners w WHERE w.id = s.id)
"""

SILVER_WEATHER_APPEND_NEW = f"""
SELECT *, false AS is_new FROM silver_weather
UNION ALL
SELECT *, true FROM (({SILVER_WEATHER_BUILD}) EXCEPT SELECT * FROM silver_weather)
"""

ACCIDENT_WEATHER_JOIN = """
SELECT a.id, severity, a.start_time AS start_time_acc, end_time, start_lat, start_lng, city, state, country, timezone,
    distance_mi_, event_date, w.start_time AS start_time_weather, w.* EXCLUDE (id, start_time)
FROM silver_accidents a JOIN silver_weather w ON a.id = w.id
"""

ACCIDENT_WEATHER_JOIN_AUDIT = """
WITH a AS (SELECT id, count(*) AS n FROM silver_accidents WHERE id IS NOT NULL GROUP BY id),
w AS (SELECT id, count(*) AS n FROM silver_weather WHERE id IS NOT NULL GROUP BY id)
SELECT coalesce(a.n, 0) AS accident_rows, coalesce(w.n, 0) AS weather_rows, count(*) AS n_ids,
    CAST(coalesce(sum(a.n * w.n), 0) AS BIGINT) AS joined_rows, min(id) AS example_id
FROM a FULL JOIN w USING (id) GROUP BY a.n, w.n
"""

MISSING_WEATHER_LOOKUP = f"""
WITH starts AS (
    SELECT DISTINCT id, state, city, {parse_timestamp_sql("start_time")} AS started_at FROM silver_accidents
    WHERE id || state || city IS NOT NULL AND started_at IS NOT NULL
),
means AS (
    SELECT id, avg(temperature_f_) AS temperature_f_, avg(humidity_pct_) AS humidity_pct_
    FROM silver_weather GROUP BY id
),
donors AS (SELECT * FROM starts JOIN means USING (id)),
in_need AS (SELECT * FROM starts ANTI JOIN means USING (id))
SELECT n.*, d.id AS donor_id, date_diff('second', d.started_at, n.started_at) AS age_seconds,
    d.temperature_f_, d.humidity_pct_
FROM in_need n LEFT JOIN donors d ON n.state = d.state AND n.city = d.city
    AND d.started_at BETWEEN n.started_at - INTERVAL 86400 SECOND AND n.started_at
QUALIFY row_number() OVER (PARTITION BY n.id, n.state, n.city, n.started_at ORDER BY d.started_at DESC, d.id) = 1
"""
