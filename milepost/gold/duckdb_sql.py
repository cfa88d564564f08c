"""Reference implementations of the mart queries in DuckDB SQL."""

from milepost.functions.duckdb_sql import (
    ACCIDENT_WEATHER_PAIRS,
    parse_date_sql,
    parse_timestamp_sql,
)
from milepost.silver.duckdb_sql import SILVER_ACCIDENTS_BUILD

MART_SEVERITY_BY_CITY_DAY_WEATHER = f"""
SELECT city, {parse_date_sql("start_time")} AS event_date, weather_condition, avg(severity) AS avg_severity,
    count(*) AS nb_accidents, avg(temperature_f_) AS avg_temp, avg(humidity_pct_) AS avg_humidity
FROM {ACCIDENT_WEATHER_PAIRS} GROUP BY 1, 2, 3 HAVING count(severity) > 0
"""

MART_ACCIDENTS_BY_HOUR_AND_STATE = f"""
SELECT state, CAST(hour({parse_timestamp_sql("start_time")}) AS INTEGER) AS hour, count(*) AS nb_accidents
FROM silver_accidents GROUP BY 1, 2
"""

MART_WEATHER_IMPACT_ON_SEVERITY = f"""
SELECT weather_condition, avg(severity) AS avg_severity, count(*) AS nb_accidents
FROM {ACCIDENT_WEATHER_PAIRS} GROUP BY 1 HAVING count(severity) > 0
"""


def _calendar_mart_sql(accidents: str) -> str:
    return f"""
    SELECT CAST(began AS DATE) AS event_date, CAST(year(began) AS INTEGER) AS year,
        CAST(month(began) AS INTEGER) AS month, CAST(day(began) AS INTEGER) AS day, dayname(began) AS day_of_week,
        coalesce(dayname(began) IN ('Saturday', 'Sunday'), false) AS is_weekend,
        count(*) AS nb_accidents, avg(severity) AS avg_severity, sum(distance_mi_) AS total_distance,
        avg(date_diff('second', began, ended) / 60) AS avg_duration_min
    FROM (SELECT *, {parse_timestamp_sql("start_time")} AS began, {parse_timestamp_sql("end_time")} AS ended FROM {accidents})
    GROUP BY 1, 2, 3, 4, 5, 6
    """


MART_TEMPORAL_ANALYSIS = _calendar_mart_sql("silver_accidents")

MART_TEMPORAL_INCREMENTAL_REFRESH = _calendar_mart_sql(
    f"(FROM silver_accidents UNION ALL {SILVER_ACCIDENTS_BUILD})"
)

MART_TEMPORAL_RESTATEMENTS = f"""
SELECT event_date, old.nb_accidents AS nb_before, new.nb_accidents AS nb_after,
    old.avg_severity AS avg_severity_before, new.avg_severity AS avg_severity_after
FROM ({MART_TEMPORAL_ANALYSIS}) old JOIN ({MART_TEMPORAL_INCREMENTAL_REFRESH}) new USING (event_date)
WHERE new.nb_accidents > old.nb_accidents
"""


def _with_row_numbers_sql(mart_sql: str, *keys: str) -> str:
    order_by = ", ".join(f"{key} NULLS LAST" for key in keys)
    return f"(SELECT row_number() OVER (ORDER BY {order_by}) AS row_no, * FROM ({mart_sql}))"


_CITY_KEYS = ("city", "event_date", "weather_condition")

MART_PAGE_OFFSET = f"""
SELECT * FROM {_with_row_numbers_sql(MART_SEVERITY_BY_CITY_DAY_WEATHER, *_CITY_KEYS)} WHERE row_no BETWEEN 501 AND 600
"""

# Insert the cursor (the last key seen) as a marker row that sorts after any mart row with the same key.
_CITY_MART_WITH_CURSOR = f"""
SELECT *, false AS is_marker FROM ({MART_SEVERITY_BY_CITY_DAY_WEATHER})
UNION ALL
SELECT 'Vorquellin', DATE '2023-06-20', 'Clear', NULL, NULL, NULL, NULL, true
"""

MART_PAGE_KEYSET = f"""
WITH ordered AS {_with_row_numbers_sql(_CITY_MART_WITH_CURSOR, *_CITY_KEYS, "is_marker")},
shifted AS (
    SELECT row_no - (SELECT row_no FROM ordered WHERE is_marker) AS row_no, * EXCLUDE (row_no, is_marker) FROM ordered
)
SELECT * FROM shifted WHERE row_no BETWEEN 1 AND 100
"""

PAGE_REQUEST_VALIDATION = """
WITH filled AS (
    SELECT request_id, route, coalesce(offset_text, '0') AS o, coalesce(limit_text, '10') AS l FROM page_requests
)
SELECT request_id, route,
    CASE WHEN route NOT IN (
            '/severity-by-city-weather', '/accidents-hourly-state', '/weather-impact-severity', '/temporal-analysis'
         ) THEN 'unknown_route'
         WHEN NOT regexp_full_match(o, '[0-9]{1,18}') THEN 'bad_offset'
         WHEN NOT regexp_full_match(l, '[0-9]{1,18}') OR TRY_CAST(l AS BIGINT) > 100 THEN 'bad_limit'
         ELSE 'ok' END AS status,
    if(status = 'ok', TRY_CAST(o AS BIGINT), NULL) AS page_offset,
    if(status = 'ok', TRY_CAST(l AS INTEGER), NULL) AS page_limit
FROM filled
"""

_NUMBERED_MARTS = f"""(
    SELECT '/severity-by-city-weather' AS route, * FROM {_with_row_numbers_sql(MART_SEVERITY_BY_CITY_DAY_WEATHER, *_CITY_KEYS)}
    UNION ALL BY NAME
    SELECT '/accidents-hourly-state' AS route, * FROM {_with_row_numbers_sql(MART_ACCIDENTS_BY_HOUR_AND_STATE, "state", "hour")}
    UNION ALL BY NAME
    SELECT '/weather-impact-severity' AS route, * FROM {_with_row_numbers_sql(MART_WEATHER_IMPACT_ON_SEVERITY, "weather_condition")}
    UNION ALL BY NAME
    SELECT '/temporal-analysis' AS route, * FROM {_with_row_numbers_sql(MART_TEMPORAL_ANALYSIS, "event_date")}
)"""

DATABASE_PAGE_READ = f"""
WITH marts AS (SELECT *, count(*) OVER (PARTITION BY route) AS n FROM {_NUMBERED_MARTS}),
paged AS (
    SELECT *, unnest(['first', 'middle', 'next', 'last']) AS page,
        unnest([0, n // 2, n // 2 + 10, greatest(n - 50, 0)]) AS skipped, unnest([10, 10, 100, 100]) AS size
    FROM marts
)
SELECT route, page, row_no - skipped AS row_no, city, event_date, weather_condition, state, hour, year, month, day,
    day_of_week, is_weekend, nb_accidents, avg_severity,
    if(isfinite(avg_temp), avg_temp, NULL) AS avg_temp, if(isfinite(avg_humidity), avg_humidity, NULL) AS avg_humidity,
    if(isfinite(total_distance), total_distance, NULL) AS total_distance, avg_duration_min
FROM paged WHERE paged.row_no BETWEEN skipped + 1 AND skipped + size
"""

MART_PAGES_SERVE = f"""
WITH marts AS {_NUMBERED_MARTS}
SELECT request_id, row_no, m.route, city, event_date, weather_condition, state, hour, nb_accidents, avg_severity
FROM ({PAGE_REQUEST_VALIDATION}) r
JOIN marts m ON r.route = m.route AND row_no > page_offset AND row_no <= page_offset + page_limit
"""


def _joined_reconciliation_sql(mart_name: str, mart_sql: str, group_keys: str) -> str:
    return f"""
    SELECT '{mart_name}' AS mart, count(*) AS accident_rows, count(*) FILTER (partners = 0) AS unmatched,
        CAST(coalesce(sum(greatest(partners - 1, 0)), 0) AS BIGINT) AS multiplied,
        (SELECT count(*) FROM (FROM {ACCIDENT_WEATHER_PAIRS} QUALIFY count(severity) OVER (PARTITION BY {group_keys}) = 0)) AS filtered,
        (SELECT CAST(coalesce(sum(nb_accidents), 0) AS BIGINT) FROM ({mart_sql})) AS mart_total
    FROM (SELECT (SELECT count(*) FROM silver_weather w WHERE w.id = a.id) AS partners FROM silver_accidents a)
    """


def _simple_reconciliation_sql(mart_name: str, mart_sql: str) -> str:
    return f"""
    SELECT '{mart_name}', count(*), 0, 0, 0, (SELECT CAST(coalesce(sum(nb_accidents), 0) AS BIGINT) FROM ({mart_sql}))
    FROM silver_accidents
    """


MART_RECONCILIATION = " UNION ALL ".join(
    [
        _joined_reconciliation_sql(
            "mart_severity_by_city_day_weather",
            MART_SEVERITY_BY_CITY_DAY_WEATHER,
            f"city, {parse_date_sql('start_time')}, weather_condition",
        ),
        _joined_reconciliation_sql(
            "mart_weather_impact_on_severity",
            MART_WEATHER_IMPACT_ON_SEVERITY,
            "weather_condition",
        ),
        _simple_reconciliation_sql(
            "mart_accidents_by_hour_and_state", MART_ACCIDENTS_BY_HOUR_AND_STATE
        ),
        _simple_reconciliation_sql("mart_temporal_analysis", MART_TEMPORAL_ANALYSIS),
    ]
)

MART_SIZES = " UNION ALL ".join(
    f"SELECT '{mart_name}' AS mart, count(*) AS n, CAST(coalesce(sum(nb_accidents), 0) AS BIGINT) AS total FROM ({mart_sql})"
    for mart_name, mart_sql in {
        "mart_severity_by_city_day_weather": MART_SEVERITY_BY_CITY_DAY_WEATHER,
        "mart_accidents_by_hour_and_state": MART_ACCIDENTS_BY_HOUR_AND_STATE,
        "mart_weather_impact_on_severity": MART_WEATHER_IMPACT_ON_SEVERITY,
        "mart_temporal_analysis": MART_TEMPORAL_ANALYSIS,
    }.items()
)

GOLD_MARTS_PUBLISH = f"""
SELECT run_no, mart, if(run_no = 1 AND mart = 'mart_accidents_by_hour_and_state', 'failed', 'written') AS status,
    if(status = 'written', n, NULL) AS n_rows, if(status = 'written', total, NULL) AS nb_accidents
FROM (SELECT unnest([1, 2]) AS run_no, * FROM ({MART_SIZES}))
"""
