"""Tests for approximate aggregations against exact results, and for report edge cases."""

from bisect import bisect_left, bisect_right

import pytest

from milepost.functions.duckdb_sql import union_over_columns
from milepost.reports import estimates, queries, timeline, weather_effects
from milepost.silver.refine import Silver
from tests.helpers import assert_same_rows, sql_rows, create_table_df


def test_distinct_estimates_are_within_five_percent(spark, any_data):
    reference_sql = """
        SELECT state, CAST(date_trunc('month', situation_date) AS DATE) AS month, count(*), count(DISTINCT id)
        FROM bronze_accidents WHERE id IS NOT NULL GROUP BY GROUPING SETS ((state, month), (state))
    """
    exact_counts = {row[:3]: row[3] for row in sql_rows(any_data, reference_sql)}
    estimate_rows = queries.approx_distinct_accidents(spark, any_data).collect()
    assert_same_rows((row[:3] for row in estimate_rows), exact_counts)
    assert all(
        row.approx_ids == pytest.approx(exact_counts[row[:3]], rel=0.05, abs=2)
        for row in estimate_rows
    )


def test_sketches_stay_small_and_deduplicate_ids_across_days(spark):
    df = spark.range(900_000).selectExpr(
        "'JF' AS state",
        "string(id % 400000) AS id",
        "date_add(DATE '2023-01-30', int(id / 300000)) AS situation_date",
    )
    sketches = estimates.build_daily_id_sketches(df)
    assert all(len(row.ids) < 20_000 for row in sketches.collect())
    counts = [
        row.approx_ids
        for row in estimates.estimate_distinct_ids_by_month(sketches)
        .orderBy("month_start")
        .collect()
    ]
    assert counts == pytest.approx([400_000, 400_000, 300_000], rel=0.05)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, any_data):
    sql_template = "SELECT weather_condition, '<name>', list(<name>) FROM silver_weather WHERE isfinite(<name>) GROUP BY 1"
    sorted_values = {
        (condition, measure): sorted(values)
        for condition, measure, values in sql_rows(
            any_data, union_over_columns(sql_template)
        )
    }
    quantiles = queries.approx_weather_quantiles(spark, any_data).collect()
    expected = [
        (*key, percentile, len(values))
        for key, values in sorted_values.items()
        for percentile in (5, 25, 50, 75, 95)
    ]
    assert_same_rows((row[:4] for row in quantiles), expected)
    for condition, measure, percentile, n_values, value in quantiles:
        min_rank = bisect_left(sorted_values[condition, measure], value) + 1
        max_rank = bisect_right(sorted_values[condition, measure], value)
        tolerance = 0.01 * n_values + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= percentile / 100 * n_values
            <= max_rank + tolerance
        )


def _assert_frequent_item_counts(frequent_items: list, exact_counts: dict) -> None:
    total = sum(exact_counts.values())
    assert len({row[:3] for row in frequent_items}) == len(frequent_items)
    assert {place for place, n in exact_counts.items() if 1000 * n >= total} <= {
        row[:3] for row in frequent_items
    }
    for row in frequent_items:
        assert row.n_total == total and exact_counts[row[:3]] >= 0.0008 * total
        assert abs(row.approx_rows - exact_counts[row[:3]]) <= 0.0002 * total


def test_frequent_street_counts_are_within_error_bounds(spark, any_data):
    reference_sql = """
        SELECT state, city, street, count(*)
        FROM bronze_accidents WHERE state || city || street IS NOT NULL GROUP BY ALL
    """
    exact_counts = {row[:3]: row[3] for row in sql_rows(any_data, reference_sql)}
    _assert_frequent_item_counts(
        queries.approx_frequent_streets(spark, any_data).collect(), exact_counts
    )


def test_finds_street_at_frequency_threshold_when_cardinality_exceeds_sketch_capacity(
    spark,
):
    street_expr = """
        CASE WHEN id % 1000 = 1 THEN 'mark' WHEN id % 1500 = 2 THEN 'below' WHEN id % 3 = 0 THEN 'hot'
        ELSE string(id) END
    """
    df = spark.range(0, 600_000, numPartitions=6).selectExpr(
        "'JF' AS state", "'Oslo' AS city", f"{street_expr} AS street"
    )
    exact_counts = {
        row[:3]: row[3]
        for row in df.groupBy(*df.columns).count().filter("count > 1").collect()
    }
    frequent_streets = estimates.find_frequent_streets(df).collect()
    _assert_frequent_item_counts(
        frequent_streets,
        exact_counts | dict.fromkeys(range(600_000 - sum(exact_counts.values())), 1),
    )
    assert {row.street for row in frequent_streets} == {"mark", "hot"}


def test_utc_hour_counts_handle_dst_overlap_and_gap(spark):
    start_times = [
        ("2022-11-06 01:30:00", "America/New_York"),
        ("2022-03-13 02:30:00", "America/New_York"),
    ]
    start_times += [
        ("2022-03-13 02:30:00", zone) for zone in ("EST", "Mars/Olympus", None)
    ]
    accidents = create_table_df(
        spark,
        "silver_accidents",
        [{"start_time": start, "timezone": zone} for start, zone in start_times],
    )
    assert_same_rows(
        timeline.count_by_utc_hour(accidents).drop("utc_date"),
        [(5, 1), (7, 1), (None, 3)],
    )


def test_correlation_is_null_for_constant_column_or_single_observation(spark):
    accidents = [{"id": str(i), "severity": i} for i in (1, 2, 2, 3, 3, 3)]
    weather = [
        {"id": str(i), "temperature_f_": 1e9 - i, "humidity_pct_": 0.1}
        for i in (1, 2, 3)
    ]
    weather[0]["visibility_mi_"] = 5.0
    silver = Silver(
        create_table_df(spark, "silver_accidents", accidents),
        create_table_df(spark, "silver_weather", weather),
    )
    assert_same_rows(
        weather_effects.compute_correlations(silver)
        .filter("variable_a = 'severity'")
        .drop("variable_a"),
        [
            ("temperature_f_", 6, -1.0),
            ("humidity_pct_", 6, None),
            ("visibility_mi_", 1, None),
            ("wind_speed_mph_", 0, None),
        ],
    )


def test_adjusted_odds_ratio_removes_confounding_by_state(spark):
    # (state, weather condition) -> (severe accident count, non-severe accident count)
    counts = {
        ("JF", "Snow"): (8, 8),
        ("JF", "Clear"): (1, 1),
        ("QB", "Snow"): (1, 4),
        ("QB", "Clear"): (4, 16),
    }
    observations = [
        (*key, severity)
        for key, (n_severe, n_mild) in counts.items()
        for severity in [4] * n_severe + [2] * n_mild
    ]
    rows = [
        {
            "id": str(i),
            "state": state,
            "weather_condition": condition,
            "severity": severity,
        }
        for i, (state, condition, severity) in enumerate(observations)
    ]
    silver = Silver(
        create_table_df(spark, "silver_accidents", rows),
        create_table_df(spark, "silver_weather", rows),
    )
    snow_df = weather_effects.compute_severe_odds_ratios(silver).filter(
        "weather_condition = 'Snow'"
    )
    assert_same_rows(snow_df, [("Snow", 21, 9, 2.55, 1.0)])
