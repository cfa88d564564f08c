"""DuckDB SQL reference implementations of the ML queries that have exact results."""

from milepost.functions.duckdb_sql import (
    ACCIDENT_WEATHER_PAIRS,
    union_over_columns,
    parse_number_sql,
)
from milepost.schemas import BAND_WIDTHS, MEASURES, PLACE_COLUMNS

LABELLED_ROWS = f"""(
    SELECT * FROM {ACCIDENT_WEATHER_PAIRS}
    WHERE severity IS NOT NULL AND city || state || country || timezone IS NOT NULL
        AND {" AND ".join(f"isfinite({name})" for name in MEASURES)}
)"""

TRAINING_FRAME = f"SELECT id, severity, {', '.join((*PLACE_COLUMNS, *MEASURES))} FROM {LABELLED_ROWS}"


def _category_index_sql(source: str) -> str:
    template = f"""
    SELECT '<name>' AS feature, <name> AS category,
        CAST(row_number() OVER (ORDER BY count(*) DESC, <name>) - 1 AS INTEGER) AS category_idx, count(*) AS n_rows
    FROM {source} GROUP BY <name>
    """
    return union_over_columns(template, PLACE_COLUMNS)


CATEGORY_INDEX = _category_index_sql(LABELLED_ROWS)

_INDEX_LOOKUPS = ", ".join(
    f"(SELECT category_idx FROM indexes WHERE feature = '{name}' AND category = {name})"
    for name in PLACE_COLUMNS
)
_STDDEVS = ", ".join(f"stddev_samp(raw[{index}])" for index in range(1, 9))

SCALED_FEATURE_VECTORS = f"""
WITH labelled AS (SELECT *, coalesce(event_date < DATE '2023-01-01', false) AS is_fitting FROM {LABELLED_ROWS}),
indexes AS MATERIALIZED ({_category_index_sql("labelled WHERE is_fitting")}),
vectors AS MATERIALIZED (SELECT id, severity, is_fitting, [{_INDEX_LOOKUPS}, {", ".join(MEASURES)}] AS raw FROM labelled)
SELECT id, severity, is_fitting,
    list_transform(raw, lambda value, i: coalesce(value / nullif(deviations[i], 0), 0)) AS features
FROM (SELECT *, (SELECT [{_STDDEVS}] FROM vectors WHERE is_fitting) AS deviations FROM vectors)
WHERE list_count(raw) = 8
"""

SEVERITY_BASELINE_F1 = f"""
WITH usual AS (
    SELECT weather_condition, severity AS prediction FROM {LABELLED_ROWS} WHERE event_date < DATE '2023-01-01'
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY weather_condition ORDER BY count(*) DESC, severity) = 1
),
scored AS MATERIALIZED (
    SELECT severity AS truth, prediction FROM {LABELLED_ROWS} t
    JOIN usual u ON t.weather_condition IS NOT DISTINCT FROM u.weather_condition
    WHERE event_date >= DATE '2023-01-01'
),
counts AS MATERIALIZED (
    SELECT severity,
        (SELECT count(*) FROM scored WHERE truth = severity) AS support,
        (SELECT count(*) FROM scored WHERE prediction = severity) AS n_predicted,
        (SELECT count(*) FROM scored WHERE truth = severity AND prediction = severity) AS n_correct
    FROM (SELECT truth AS severity FROM scored UNION SELECT prediction FROM scored)
),
scores AS (
    SELECT *, if(n_predicted = 0, 0, n_correct / n_predicted) AS class_precision,
        if(support = 0, 0, n_correct / support) AS class_recall,
        if(n_correct = 0, 0, 2 / (1 / class_precision + 1 / class_recall)) AS class_f1
    FROM counts
)
SELECT *, sum(class_f1 * support) OVER () / sum(support) OVER () AS weighted_f1 FROM scores
"""


def _drift_sql(measure: str, bin_width: int) -> str:
    return f"""(
    WITH old AS (
        SELECT floor({measure} / {bin_width}) AS band, count(*) AS n FROM silver_weather WHERE isfinite({measure}) GROUP BY 1
    ),
    new AS (
        SELECT CAST(date_trunc('month', situation_date) AS DATE) AS month_start,
            floor({parse_number_sql(measure)} / {bin_width}) AS band, count(*) AS n
        FROM bronze_accidents WHERE isfinite({parse_number_sql(measure)}) GROUP BY 1, 2
    ),
    bands AS (
        SELECT month_start, band FROM new
        UNION
        SELECT unnest((SELECT list(DISTINCT month_start) FROM new)), band FROM old
    ),
    counts AS (
        SELECT month_start, coalesce(old.n, 0) AS n_old, coalesce(new.n, 0) AS n_new
        FROM bands LEFT JOIN old USING (band) LEFT JOIN new USING (month_start, band)
    ),
    shares AS (
        SELECT *, (n_old + 1) / sum(n_old + 1) OVER month AS p, (n_new + 1) / sum(n_new + 1) OVER month AS q
        FROM counts WINDOW month AS (PARTITION BY month_start)
    )
    SELECT '{measure}' AS measure, month_start, CAST(sum(s.n_old) AS BIGINT) AS n_old,
        CAST(sum(s.n_new) AS BIGINT) AS n_new, sum((p - q) * ln(p / q)) AS psi
    FROM shares s GROUP BY month_start HAVING sum(s.n_old) > 0
    )"""


FEATURE_DRIFT = " UNION ALL ".join(
    _drift_sql(name, width) for name, width in BAND_WIDTHS.items()
)
