"""DuckDB reference queries for the exact spatial analyses."""

from milepost.functions.duckdb_sql import parse_number_sql, parse_timestamp_sql

_GEOLOCATED_ACCIDENTS = f"""(
    SELECT id, severity, {parse_timestamp_sql("start_time")} AS began,
        {parse_number_sql("start_lat", "DECIMAL(30, 24)")} AS lat, {parse_number_sql("start_lng", "DECIMAL(30, 24)")} AS lng
    FROM silver_accidents WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
)"""

_CELLS = f"""(
    SELECT CAST(floor(lat * 50) AS INTEGER) AS cell_y, CAST(floor(lng * 50) AS INTEGER) AS cell_x,
        count(*) AS n, sum(severity) AS severity_sum, nullif(count(severity), 0) AS n_graded
    FROM {_GEOLOCATED_ACCIDENTS} GROUP BY ALL
)"""

_CELLS_ADJACENT = "b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1 AND b.cell_x BETWEEN a.cell_x - 1 AND a.cell_x + 1"

GRID_HOTSPOTS = f"""
WITH cells AS MATERIALIZED {_CELLS},
around AS (
    SELECT a.cell_y, a.cell_x, a.n AS nb_accidents, CAST(sum(b.n) AS BIGINT) AS nb_around,
        a.severity_sum / a.n_graded AS avg_severity
    FROM cells a JOIN cells b ON {_CELLS_ADJACENT} GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY nb_around DESC, nb_accidents DESC, cell_y, cell_x) AS INTEGER)
    AS hotspot_rank, *
FROM around QUALIFY hotspot_rank <= 100
"""

HOTSPOT_REGIONS = f"""
WITH RECURSIVE dense AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY cell_y, cell_x) AS node, * FROM {_CELLS} WHERE n >= 3
),
links AS MATERIALIZED (SELECT a.node AS a, b.node AS b FROM dense a JOIN dense b ON {_CELLS_ADJACENT}),
reach(node, other) AS (SELECT node, node FROM dense UNION SELECT node, b FROM reach JOIN links ON other = a),
regions AS (SELECT node, min(other) AS region FROM reach GROUP BY node)
SELECT arg_min(cell_y, node) AS cell_y, arg_min(cell_x, node) AS cell_x, count(*) AS n_cells,
    CAST(sum(n) AS BIGINT) AS nb_accidents, sum(severity_sum) / sum(n_graded) AS avg_severity
FROM dense JOIN regions USING (node) GROUP BY region
"""

_POINTS_AND_CLOSE_PAIRS = f"""
points AS MATERIALIZED (
    SELECT id, began, radians(lat) AS north, radians(lng) AS east FROM {_GEOLOCATED_ACCIDENTS}
    WHERE id IS NOT NULL AND began IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY began, lat, lng) = 1
),
close_pairs AS MATERIALIZED (
    SELECT p.id, e.id AS earlier_id, date_diff('second', e.began, p.began) AS gap_seconds,
        2 * 3958.8 * asin(least(1, sqrt(
            sin((p.north - e.north) / 2) ^ 2 + cos(p.north) * cos(e.north) * sin((p.east - e.east) / 2) ^ 2
        ))) AS distance_mi
    FROM points p JOIN points e ON e.began BETWEEN p.began - INTERVAL 1800 SECOND AND p.began
    WHERE p.id != e.id AND distance_mi <= 1
)"""

SECONDARY_ACCIDENTS = f"""
WITH {_POINTS_AND_CLOSE_PAIRS}
SELECT id, earlier_id AS primary_id, gap_seconds, distance_mi, count(*) OVER (PARTITION BY id) AS n_candidates
FROM close_pairs WHERE gap_seconds >= 1
QUALIFY row_number() OVER (PARTITION BY id ORDER BY gap_seconds DESC, earlier_id) = 1
"""

ACCIDENT_CHAINS = f"""
WITH RECURSIVE {_POINTS_AND_CLOSE_PAIRS},
links AS MATERIALIZED (SELECT unnest([id, earlier_id]) AS a, unnest([earlier_id, id]) AS b FROM close_pairs),
reach(id, other) AS (SELECT a, a FROM links UNION SELECT id, b FROM reach JOIN links ON other = a)
SELECT r.id, first(p.id ORDER BY p.began, p.id) AS chain_id, count(*) AS chain_size,
    date_diff('second', min(p.began), max(p.began)) AS chain_seconds
FROM reach r JOIN points p ON p.id = r.other GROUP BY r.id
"""
