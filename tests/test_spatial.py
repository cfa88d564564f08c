"""Tests for dense-cluster searches against brute force, and for hotspot classification on synthetic patterns."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from milepost.sources.tables import read_table
from milepost.spatial import duckdb_sql, neighbours, queries
from milepost.spatial.emerging import classify_hotspots
from milepost.spatial.follow_ups import find_chains, find_secondary
from tests.awkward_tables import write_tables
from tests.helpers import assert_matches_sql, assert_same_rows, create_table_df


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory) -> str:
    """Write clusters of varying width, about a mile and half an hour apart, so many are only partly in search range."""
    rng, rows = random.Random(3), []
    for _ in range(45):
        lat = 40 + rng.uniform(0, 0.07)
        lng = -75 + rng.uniform(0, 0.07)
        offset_seconds = rng.randrange(12_000)
        width = rng.choice([0, 0.0005, 0.006])
        duration = rng.choice([1, 60, 900])
        for _ in range(rng.choice([1, 5, 25])):
            rows.append(
                {
                    "id": f"A-{rng.randrange(10**6)}",
                    "start_time": str(
                        datetime(2023, 1, 1)
                        + timedelta(seconds=offset_seconds + rng.randrange(duration))
                    ),
                    "start_lat": f"{lat + rng.uniform(0, width):.6f}",
                    "start_lng": f"{lng + rng.uniform(0, width):.6f}",
                }
            )
    return write_tables(tmp_path_factory.mktemp("crowded"), {"silver_accidents": rows})


@pytest.mark.parametrize(
    ("search", "statement"),
    [
        (find_secondary, duckdb_sql.SECONDARY_ACCIDENTS),
        (find_chains, duckdb_sql.ACCIDENT_CHAINS),
    ],
    ids=["secondary", "chains"],
)
@pytest.mark.parametrize("block_size", [3, 200])
def test_splitting_dense_boxes_preserves_results(
    spark, crowded_data, monkeypatch, search, statement, block_size
):
    monkeypatch.setattr(neighbours, "CROWD_SIZE", 3)
    monkeypatch.setattr(neighbours, "BLOCK_SIZE", block_size)
    assert_matches_sql(
        search(read_table(spark, crowded_data, "silver_accidents")),
        crowded_data,
        statement,
    )


def test_large_cluster_is_counted_without_enumerating_pairs(spark):
    accidents_df = spark.range(100_000).selectExpr(
        "format_string('%06d', id) AS id",
        "format_string('2023-01-01 08:00:0%d', id % 2) AS start_time",
        "format_string('40.000%06d', id) AS start_lat",
        "'-75' AS start_lng",
    )
    secondary_df = (
        find_secondary(accidents_df)
        .groupBy("primary_id", "gap_seconds", "n_candidates")
        .count()
    )
    assert_same_rows(secondary_df, [("000000", 1, 50_000, 50_000)])
    chains_df = (
        find_chains(accidents_df)
        .groupBy("chain_id", "chain_size", "chain_seconds")
        .count()
    )
    assert_same_rows(chains_df, [("000000", 100_000, 1, 100_000)])


def test_classifies_synthetic_hotspot_patterns(spark):
    patterns = {
        "new": lambda month: 12 * (month >= 20),
        "growing": lambda month: 8 + month,
        "lasting": lambda month: 20 + 8 * (month % 2),
        "fading": lambda month: max(0, 30 - 2 * month),
        "sporadic": lambda month: 15 * (month == 11),
    }
    rows = []
    for month in range(24):
        day = date(2021 + month // 12, 1 + month % 12, 15)
        for lat, get_count in enumerate(patterns.values()):
            rows += [
                {"event_date": day, "start_lat": str(lat), "start_lng": "0"}
            ] * get_count(month)
        rows += [
            {"event_date": day, "start_lat": str(10 + month), "start_lng": str(lng)}
            for lng in range(40)
        ]
    hotspots_df = classify_hotspots(
        create_table_df(spark, "silver_accidents", rows)
    ).select("cell_y", "pattern")
    assert_same_rows(
        hotspots_df, [(50 * lat, pattern) for lat, pattern in enumerate(patterns)]
    )


def test_inactive_hotspot_is_classified_as_fading(spark):
    rows = []
    for month in range(24):
        day = date(2021 + month // 12, 1 + month % 12, 15)
        rows += [{"event_date": day, "start_lat": "0", "start_lng": "0"}] * (
            6 if 4 <= month < 19 else 0
        )
        rows += [
            {"event_date": day, "start_lat": str(10 + month), "start_lng": str(lng)}
            for lng in range(40)
        ]
    (cell,) = classify_hotspots(
        create_table_df(spark, "silver_accidents", rows)
    ).collect()
    assert (cell.n_hot_months, cell.pattern) == (15, "fading") and abs(
        cell.trend_z
    ) < 1.96


def test_trend_measures_cell_share_not_nationwide_growth(spark):
    accidents = []
    for month in range(1, 13):
        # Latitude 0 keeps a third of a growing total; latitude 1 grows too, but more slowly.
        steady_lats, slower_lats = [0] * 40 * month, [1] * (30 + 10 * month)
        background_lats = [10 + i / 10 for i in range(70 * month - 30)]
        accidents += [
            (month, lat) for lat in steady_lats + slower_lats + background_lats
        ]
    rows = [
        {
            "event_date": date(2023, month, 1),
            "start_lat": f"{lat / 2:.2f}",
            "start_lng": "0",
        }
        for month, lat in accidents
    ]
    months, lats = np.array(accidents).T
    slower_z = np.corrcoef(months, lats == 1)[0, 1] * np.sqrt(len(accidents))
    hotspots_df = classify_hotspots(
        create_table_df(spark, "silver_accidents", rows)
    ).select("cell_y", "trend_z")
    assert_same_rows(hotspots_df, [(0, 0.0), (25, slower_z)])


def test_emerging_hotspots_are_unique_and_have_hot_months(spark, any_data):
    cells = queries.emerging_hotspots(spark, any_data).collect()
    assert len({(cell.cell_y, cell.cell_x) for cell in cells}) == len(cells)
    for cell in cells:
        assert cell.n_recent_hot_months <= cell.n_hot_months <= cell.n_months
        assert cell.first_hot_month <= cell.last_hot_month and cell.nb_accidents > 0
