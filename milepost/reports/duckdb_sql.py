"""DuckDB SQL reference queries for the exact (non-approximate) reports."""

from itertools import combinations

from milepost.functions.duckdb_sql import ACCIDENT_WEATHER_PAIRS, parse_timestamp_sql
from milepost.schemas import BAND_WIDTHS, MEASURES

_ACCIDENTS_WITH_TIMESTAMPS = f"(SELECT *, {parse_timestamp_sql('start_time')} AS began, {parse_timestamp_sql('end_time')} AS ended FROM silver_accidents)"

TOP_CITIES_PER_STATE = """
SELECT state, CAST(row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, city) AS INTEGER) AS city_rank,
    city, count(*) AS nb_accidents, count(*) / sum(count(*)) OVER (PARTITION BY state) AS state_share,
    avg(severity) AS avg_severity
FROM silver_accidents WHERE state IS NOT NULL AND city IS NOT NULL
GROUP BY state, city QUALIFY city_rank <= 10
"""

STATE_MONTHLY_RANKING = """
WITH months AS (
    SELECT CAST(date_trunc('month', event_date) AS DATE) AS month_start, state, count(*) AS n
    FROM silver_accidents WHERE state IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL
)
SELECT m.month_start, m.state, m.n AS nb_accidents,
    CAST(rank() OVER (PARTITION BY m.month_start ORDER BY m.n DESC) AS INTEGER) AS state_rank,
    coalesce(b.n, 0) AS nb_year_before, (m.n - b.n) / b.n AS growth
FROM months m LEFT JOIN months b ON b.state = m.state AND b.month_start + INTERVAL 1 YEAR = m.month_start
"""

CALENDAR_ROLLUP = """
SELECT CASE grouping(year, month, day_of_week) WHEN 0 THEN 'weekday' WHEN 1 THEN 'month' WHEN 3 THEN 'year'
        ELSE 'all' END AS grain,
    year, month, day_of_week, count(*) AS nb_accidents, count(DISTINCT id) AS n_ids,
    avg(severity) AS avg_severity, sum(distance_mi_) AS total_distance
FROM (
    SELECT *, CAST(year(event_date) AS INTEGER) AS year, CAST(month(event_date) AS INTEGER) AS month,
        dayname(event_date) AS day_of_week
    FROM silver_accidents WHERE event_date IS NOT NULL
)
GROUP BY ROLLUP (year, month, day_of_week) HAVING count(*) > 0
"""

STATE_DAILY_TREND_AND_SPIKES = """
WITH days AS (
    SELECT state, event_date, count(*) AS n FROM silver_accidents
    WHERE state IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL
),
sums AS (
    SELECT d.state, d.event_date, d.n, sum(if(d.event_date - e.event_date <= 6, e.n, 0)) AS week,
        sum(if(e.event_date < d.event_date, e.n, 0)) AS earlier
    FROM days d JOIN days e ON d.state = e.state AND d.event_date - e.event_date BETWEEN 0 AND 28 GROUP BY ALL
)
SELECT state, event_date, n AS nb_accidents, week / 7 AS avg_7d, earlier / 28 AS baseline_28d,
    n >= 5 AND n > 3 * earlier / 28 AS is_spike
FROM sums
"""

# Use the previous day's UTC offset, unless only the next day's offset round-trips to the local time.
# This picks the earlier instant in a DST overlap and the pre-transition offset in a DST gap.
UTC_HOURLY_LOAD = f"""
WITH zoned AS (
    SELECT began, name AS zone FROM {_ACCIDENTS_WITH_TIMESTAMPS}
    LEFT JOIN pg_timezone_names() ON name = timezone AND name LIKE '%/%' AND name NOT LIKE 'SystemV/%'
),
readings AS (
    SELECT began, zone,
        timezone(zone, began - INTERVAL 24 HOUR) + INTERVAL 24 HOUR AS by_old_offset,
        timezone(zone, began + INTERVAL 24 HOUR) - INTERVAL 24 HOUR AS by_new_offset
    FROM zoned
),
instants AS (
    SELECT timezone('UTC', if(
        timezone(zone, by_old_offset) != began AND timezone(zone, by_new_offset) = began, by_new_offset, by_old_offset
    )) AS utc
    FROM readings
)
SELECT CAST(utc AS DATE) AS utc_date, CAST(hour(utc) AS INTEGER) AS utc_hour, count(*) AS nb_accidents
FROM instants GROUP BY ALL
"""

_SEVERE_SHARE = "count(*) FILTER (severity IN (3, 4)) / nullif(count(*) FILTER (severity BETWEEN 1 AND 4), 0)"

SEVERITY_DISTRIBUTION_BY_WEATHER = f"""
SELECT weather_condition,
    count(*) FILTER (severity = 1) AS severity_1, count(*) FILTER (severity = 2) AS severity_2,
    count(*) FILTER (severity = 3) AS severity_3, count(*) FILTER (severity = 4) AS severity_4,
    count(*) - count(*) FILTER (severity BETWEEN 1 AND 4) AS severity_other,
    {_SEVERE_SHARE} AS severe_share,
    {_SEVERE_SHARE} / nullif((SELECT {_SEVERE_SHARE} FROM {ACCIDENT_WEATHER_PAIRS}), 0) AS severe_lift
FROM {ACCIDENT_WEATHER_PAIRS} GROUP BY weather_condition
"""

SEVERITY_BY_WEATHER_BAND = " UNION ALL ".join(f"""
    SELECT '{name}' AS measure, if(isfinite({name}), floor({name} / {width}) * {width}, NULL) AS band_from,
        count(*) AS nb_accidents, avg(severity) AS avg_severity
    FROM {ACCIDENT_WEATHER_PAIRS} GROUP BY band_from
    """ for name, width in BAND_WIDTHS.items())

WEATHER_SEVERITY_CORRELATION = " UNION ALL ".join(f"""
    SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS n_pairs,
        if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM {ACCIDENT_WEATHER_PAIRS} WHERE isfinite(CAST({a} AS DOUBLE)) AND isfinite({b})
    """ for a, b in combinations(("severity", *MEASURES), 2))

CLEARANCE_TIME_PERCENTILES = f"""
SELECT state, severity, count(*) AS n_rows, quantile_cont(minutes, 0.5) AS p50_min,
    quantile_cont(minutes, 0.9) AS p90_min, quantile_cont(minutes, 0.99) AS p99_min
FROM (SELECT state, severity, date_diff('second', began, ended) / 60 AS minutes FROM {_ACCIDENTS_WITH_TIMESTAMPS})
WHERE minutes IS NOT NULL GROUP BY ALL
"""

PEAK_OPEN_ACCIDENTS = f"""
WITH spans AS MATERIALIZED (
    SELECT state, id, began, ended FROM {_ACCIDENTS_WITH_TIMESTAMPS} WHERE id || state IS NOT NULL AND ended > began
),
moments AS (
    SELECT m.state, m.began AS moment, count(DISTINCT s.id) AS n_open
    FROM spans m JOIN spans s ON s.state = m.state AND s.began <= m.began AND m.began < s.ended GROUP BY ALL
)
SELECT state, (SELECT count(DISTINCT id) FROM spans s WHERE s.state = m.state) AS n_ids,
    n_open AS peak_open, moment AS peak_at
FROM moments m QUALIFY row_number() OVER (PARTITION BY state ORDER BY n_open DESC, moment) = 1
"""

WEATHER_SEVERITY_ODDS = f"""
WITH graded AS (
    SELECT state, weather_condition, severity >= 3 AS is_severe FROM {ACCIDENT_WEATHER_PAIRS} WHERE severity BETWEEN 1 AND 4
),
compared AS (
    SELECT c.weather_condition, state, is_severe, g.weather_condition IS NOT DISTINCT FROM c.weather_condition AS is_own
    FROM graded g, (SELECT DISTINCT weather_condition FROM graded) c
),
fourfold AS (
    SELECT weather_condition, count(*) AS n,
        count(*) FILTER (is_own AND is_severe) AS a, count(*) FILTER (is_own AND NOT is_severe) AS b,
        count(*) FILTER (NOT is_own AND is_severe) AS c, count(*) FILTER (NOT is_own AND NOT is_severe) AS d
    FROM compared GROUP BY weather_condition, state
)
SELECT weather_condition, CAST(sum(a + b) AS BIGINT) AS nb_accidents, CAST(sum(a) AS BIGINT) AS nb_severe,
    sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS odds_ratio,
    sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio_within_states
FROM fourfold GROUP BY weather_condition
"""
