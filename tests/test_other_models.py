"""Tests for clearance-time and daily forecast holdout accuracy, and weather regime clustering quality."""

from datetime import date, timedelta

import numpy as np
import pytest

from milepost.functions.duckdb_sql import parse_timestamp_sql
from milepost.ml import queries
from milepost.ml.forecast import holdout_forecast
from milepost.ml.regimes import WeatherRegimes, filter_complete_readings
from milepost.schemas import MEASURES
from milepost.sources.tables import read_table
from tests.helpers import assert_same_rows, sql_rows, create_table_df

DURATIONS = f"""(
    SELECT id, severity, date_diff('second', {parse_timestamp_sql("start_time")}, {parse_timestamp_sql("end_time")}) / 60 AS minutes,
        {parse_timestamp_sql("start_time")} >= TIMESTAMP '2023-01-01' AS is_later
    FROM silver_accidents WHERE minutes > 0 AND minutes <= 1440
)"""


def test_clearance_model_predicts_positive_duration_for_every_holdout_accident(
    spark, any_data
):
    rows = queries.clearance_time_model(spark, any_data).collect()
    expected = sql_rows(
        any_data, f"SELECT id, severity, minutes FROM {DURATIONS} WHERE is_later"
    )
    assert_same_rows((row[:3] for row in rows), expected)
    assert all(0 < row.predicted_min <= 1440 for row in rows)


def test_clearance_model_beats_median_baseline_and_is_deterministic(spark, sample_data):
    rows = queries.clearance_time_model(spark, sample_data).collect()
    [(median,)] = sql_rows(
        sample_data, f"SELECT median(minutes) FROM {DURATIONS} WHERE NOT is_later"
    )
    model_error = sum(abs(row.predicted_min - row.duration_min) for row in rows)
    assert model_error < sum(abs(median - row.duration_min) for row in rows)
    assert_same_rows(queries.clearance_time_model(spark, sample_data), rows)


def test_forecast_covers_four_weeks_for_every_known_state(spark, any_data):
    reference_sql = """
        WITH dated AS (FROM silver_accidents WHERE state IS NOT NULL AND event_date IS NOT NULL),
        spanned AS (SELECT *, min(event_date) OVER () AS first_day, max(event_date) OVER () - 27 AS cut FROM dated),
        states AS (
            SELECT state, cut, count(*) / any_value(cut - first_day) AS mean
            FROM spanned WHERE event_date < cut GROUP BY ALL
        ),
        days AS (SELECT state, cut + CAST(unnest(range(28)) AS INTEGER) AS day, mean FROM states)
        SELECT state, day, (SELECT count(*) FROM dated a WHERE a.state = d.state AND event_date = day), mean FROM days d
    """
    rows = queries.state_daily_forecast(spark, any_data).collect()
    assert_same_rows((row[:4] for row in rows), sql_rows(any_data, reference_sql))
    assert all(0 <= row.forecast < float("inf") for row in rows)


@pytest.mark.parametrize(
    ("data", "greatest_ratio"), [("sample_data", 1.1), ("large_sample_data", 1.0)]
)
def test_forecast_error_is_bounded_relative_to_mean_baseline(
    spark, request, data, greatest_ratio
):
    rows = queries.state_daily_forecast(spark, request.getfixturevalue(data)).collect()
    squared_errors = {
        name: sum((row[name] - row.actual) ** 2 for row in rows)
        for name in ("forecast", "baseline")
    }
    assert squared_errors["forecast"] < greatest_ratio * squared_errors["baseline"]


def test_forecast_has_no_holdout_leakage(spark):
    days = [
        date(2023, 1, 1) + timedelta(day)
        for day in range(70)
        for _ in range(day % 7 + 1)
    ]
    rows = [{"state": "JF", "event_date": day} for day in days]
    tables = (
        create_table_df(spark, "silver_accidents", rows + rows[-100:] * n_copies)
        for n_copies in (0, 9)
    )
    assert_same_rows(
        *(holdout_forecast(accidents).drop("actual") for accidents in tables)
    )


def test_regime_clusters_are_compact_and_converged(spark, any_data):
    rows = queries.weather_regime_clusters(spark, any_data).collect()
    finite_filter = " AND ".join(f"isfinite({name})" for name in MEASURES)
    expected = sql_rows(
        any_data,
        f"SELECT id, {', '.join(MEASURES)} FROM silver_weather WHERE {finite_filter}",
    )
    assert_same_rows((row[:5] for row in rows), expected)
    if not rows:
        return
    points, labels = np.array([row[1:5] for row in rows]), np.array(
        [row.regime for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(6))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(6)])
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95


def test_regimes_are_independent_of_partitioning(spark, sample_data):
    readings = filter_complete_readings(
        read_table(spark, sample_data, "silver_weather")
    )
    assert_same_rows(
        *(
            WeatherRegimes.fit(df).assign(readings)
            for df in (readings, readings.repartition(5))
        )
    )


@pytest.mark.parametrize("n_points", [1, 6, 7])
def test_regime_count_equals_distinct_readings_up_to_k(spark, n_points):
    temperatures = [0.0] * 200 + [100.0**power for power in range(1, n_points)]
    rows = [
        {**dict.fromkeys(MEASURES, 0.1), "temperature_f_": value}
        for value in temperatures
    ]
    readings = filter_complete_readings(create_table_df(spark, "silver_weather", rows))
    model = WeatherRegimes.fit(readings)
    assert {row.regime for row in model.assign(readings).collect()} == set(
        range(min(n_points, 6))
    )
    assert model.centre_table(spark).collect()[-1][1:] == pytest.approx(
        (max(temperatures), 0.1, 0.1, 0.1)
    )
