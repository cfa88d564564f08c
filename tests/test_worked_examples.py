"""Tests for reports on small synthetic datasets with hand-calculated expected values."""

import math
from datetime import date

from milepost.ml.drift import compute_stability_index
from milepost.reports.timeline import compute_calendar_totals
from milepost.silver.plausibility import count_implausible_values
from milepost.silver.refine import Silver
from milepost.silver.versions import count_field_corrections, build_severity_history
from milepost.spatial.grid import find_dense_regions
from tests.helpers import assert_same_rows, create_table_df


def _make_july_date(day: int) -> date:
    return date(2023, 7, day)


def test_severity_version_is_valid_until_changed_on_later_date(spark):
    updates = [(1, "2"), (2, "2.0"), (3, "1"), (3, "4"), (4, "high"), (5, "2")]
    rows = [
        {"id": "a", "situation_date": _make_july_date(day), "severity": severity}
        for day, severity in updates
    ]
    assert_same_rows(
        build_severity_history(create_table_df(spark, "bronze_accidents", rows)).drop(
            "id"
        ),
        [
            (1, 2, _make_july_date(1), _make_july_date(3), False),
            (2, 4, _make_july_date(3), _make_july_date(5), False),
            (3, 2, _make_july_date(5), None, True),
        ],
    )


def test_field_counts_as_corrected_if_record_versions_differ(spark):
    reports = [
        ("a", "2", "Oslo"),
        ("a", "3", None),
        ("b", "2", "Rome"),
        ("b", "2", "Roma"),
        ("c", "1", "Bern"),
    ]
    rows = [
        {"id": id_, "severity": severity, "city": city}
        for id_, severity, city in reports
    ]
    corrections_df = count_field_corrections(
        create_table_df(spark, "bronze_accidents", rows)
    ).filter("n_corrected > 0")
    assert_same_rows(corrections_df, [("severity", 2, 1, 0.5), ("city", 2, 2, 1.0)])


def test_implausible_value_counts_exclude_nulls(spark):
    accidents = [
        {"id": "c", "severity": 7},
        {"id": "b", "severity": 0},
        {"id": "a", "severity": 4},
        {"id": "d"},
    ]
    weather = [{"id": "a", "humidity_pct_": 100.0}, {"id": "b", "humidity_pct_": 100.5}]
    silver = Silver(
        create_table_df(spark, "silver_accidents", accidents),
        create_table_df(spark, "silver_weather", weather),
    )
    assert_same_rows(
        count_implausible_values(silver).filter("n_checked > 0").drop("table_name"),
        [
            ("severity_off_scale", 3, 2, "b", 2 / 3),
            ("humidity_pct_out_of_range", 2, 1, "b", 0.5),
        ],
    )


def test_stability_index_for_two_swapped_bins(spark):
    baseline_df = create_table_df(
        spark, "silver_weather", [{"temperature_f_": 0.0}] * 2
    )
    incoming_df = create_table_df(
        spark,
        "bronze_accidents",
        [{"temperature_f_": "90", "situation_date": _make_july_date(9)}] * 2,
    )
    # With add-one smoothing, the bin proportions are 3/4 and 1/4 versus 1/4 and 3/4.
    assert_same_rows(
        compute_stability_index(baseline_df, incoming_df),
        [("temperature_f_", _make_july_date(1), 2, 2, math.log(3))],
    )


def test_dense_cells_connect_diagonally_but_not_across_sparse_cells(spark):
    cells = [("0.01", 3, 1), ("0.03", 3, 3), ("0.05", 2, 4), ("0.07", 4, 2)]
    rows = [
        {"start_lat": coord, "start_lng": coord, "severity": severity}
        for coord, n, severity in cells
        for _ in range(n)
    ]
    assert_same_rows(
        find_dense_regions(create_table_df(spark, "silver_accidents", rows)),
        [(0, 0, 2, 6, 2.0), (3, 3, 1, 4, 2.0)],
    )


def test_calendar_totals_count_distinct_ids_per_period(spark):
    events = [
        ("a", _make_july_date(3)),
        ("a", _make_july_date(4)),
        ("a", date(2023, 8, 1)),
        (None, _make_july_date(3)),
    ]
    totals_df = compute_calendar_totals(
        create_table_df(
            spark,
            "silver_accidents",
            [{"id": id_, "event_date": day} for id_, day in events],
        )
    )
    assert_same_rows(
        totals_df.filter("grain != 'weekday'").select(
            "grain", "month", "nb_accidents", "n_ids"
        ),
        [
            ("all", None, 4, 1),
            ("year", None, 4, 1),
            ("month", 7, 3, 1),
            ("month", 8, 1, 1),
        ],
    )
