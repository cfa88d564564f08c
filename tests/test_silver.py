"""Tests for Silver refresh, merge and cleanup. The misspelled city names are synthetic test data."""

import os
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, expr, isnull, when, xxhash64

from milepost.gold.marts import weather_impact_on_severity
from milepost.silver import incremental, queries
from milepost.silver.catalog import refresh_silver
from milepost.silver.city_names import reconcile_city_names, with_canonical_names
from milepost.silver.monthly_table import MonthlyAccidentTable, compact_and_report
from milepost.silver.refine import ACCIDENTS, Silver
from milepost.silver.weather_match import impute_missing_weather
from milepost.sources.journal import Journal
from milepost.sources.tables import read_table, table_path
from milepost.sources.workspace import make_unique_name
from tests.helpers import (
    assert_same_rows,
    executed_plan,
    get_parquet_mtimes,
    sql_rows,
    create_table_df,
)


@pytest.fixture
def bronze(spark, awkward_data):
    return read_table(spark, awkward_data, "bronze_accidents")


def test_refresh_reports_input_and_output_row_counts(spark, tmp_path, bronze):
    database = make_unique_name("silver")
    counts = refresh_silver(bronze, database, str(tmp_path / "it's silver"))
    silver = Silver.from_catalog(spark, database)
    assert [(count.rows_in, count.rows_kept) for count in counts] == [
        (bronze.count(), df.count()) for df in silver
    ]
    assert get_parquet_mtimes(tmp_path / "it's silver" / "silver_weather")


def test_relative_location_resolves_against_working_directory(tmp_path, bronze):
    refresh_silver(bronze, make_unique_name("silver"), os.path.relpath(tmp_path))
    assert get_parquet_mtimes(tmp_path / "silver_accidents")


def test_refresh_writes_nothing_if_column_is_missing(spark, tmp_path, bronze):
    database = make_unique_name("silver")
    with pytest.raises(ValueError, match="weather_condition"):
        refresh_silver(bronze.drop("weather_condition"), database, str(tmp_path))
    assert not spark.catalog.databaseExists(database)


def test_refresh_raises_if_column_is_missing_from_all_bronze_files(
    spark, tmp_path, bronze
):
    bronze.drop("end_time").write.parquet(table_path(str(tmp_path), "bronze_accidents"))
    with pytest.raises(ValueError, match="end_time"):
        queries.silver_refresh(spark, str(tmp_path))


def test_bucketed_tables_join_without_a_shuffle(spark, tmp_path, bronze, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    database = make_unique_name("silver")
    refresh_silver(bronze, database, str(tmp_path), id_buckets=4)
    plan = executed_plan(
        weather_impact_on_severity(Silver.from_catalog(spark, database))
    )
    assert (
        plan.count("Exchange") == 1
        and "Exchange hashpartitioning(weather_condition" in plan
    )


def test_merge_accidents_is_idempotent(spark, tmp_path, awkward_data, bronze):
    table = incremental.create_accident_table(
        read_table(spark, awkward_data, "silver_accidents"), str(tmp_path)
    )
    incremental.merge_accidents(table, bronze, batch=1)
    first_merge_df = table.read()
    incremental.merge_accidents(table, bronze, batch=2)
    assert_same_rows(table.read().drop("action"), first_merge_df.drop("action"))


def test_appending_weather_does_not_rewrite_existing_files(spark, tmp_path):
    path = str(tmp_path / "weather")
    existing = {
        "start_time": date(2023, 1, 1),
        "temperature_f_": -0.0,
        "humidity_pct_": 5.0,
    }
    incremental.create_weather_table(
        create_table_df(spark, "silver_weather", [existing] * 2), path
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    duplicate = {
        "start_time": "2023-01-01 08:00:00",
        "temperature_f_": "0",
        "humidity_pct_": "5.00",
    }
    incremental.append_new_weather(
        create_table_df(
            spark, "bronze_accidents", [duplicate, {**duplicate, "id": "a"}] * 2
        ),
        path,
    )
    assert_same_rows(
        spark.read.parquet(path).select("id", "is_new"),
        [(None, False), (None, False), ("a", True)],
    )
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()


def test_weather_imputation_lookback_is_exactly_one_day(spark):
    start_times = {
        "donor b": "2023-01-01 23:00:00",
        "donor a": "2023-01-01 23:00:00",
        "before": "2023-01-01 22:59:59",
        "with": "2023-01-01 23:00:00",
        "last": "2023-01-02 23:00:00",
        "late": "2023-01-02 23:00:01",
    }
    accidents = [
        {"id": id_, "state": "JF", "city": "Oslo", "start_time": start}
        for id_, start in start_times.items()
    ]
    weather = [
        {"id": "donor a", "temperature_f_": degrees} for degrees in (1.0, 2.0, None)
    ] + [{"id": "donor b"}]
    silver = Silver(
        create_table_df(spark, "silver_accidents", accidents),
        create_table_df(spark, "silver_weather", weather),
    )
    assert_same_rows(
        impute_missing_weather(silver).select(
            "id", "donor_id", "age_seconds", "temperature_f_"
        ),
        [
            ("before", None, None, None),
            ("with", "donor a", 0, 1.5),
            ("last", "donor a", 86400, 1.5),
            ("late", None, None, None),
        ],
    )


def test_reconciliation_merges_spelling_variants_and_typos_but_not_distinct_cities(
    spark,
):
    near, far = ("40.0", "-75.0"), ("41.0", "-75.0")
    cases = [
        ("JF", "Élverton", near, 60, "JF", "Élverton", "exact"),
        ("JF", "Élverton", near, 2, "JF", "Élverton", "spelling"),
        ("jf", " ELVERTON ", ("0", "0"), 1, "JF", "Élverton", "spelling"),
        ("JF", "Élvetron", near, 4, "JF", "Élverton", "typo"),
        ("JF", "Élvetorn", near, 1, "JF", "Élverton", "typo"),
        ("JF", "Élvertn", near, 1, "JF", "Élverton", "typo"),
        ("JF", "Élvertonn", near, 1, "JF", "Élverton", "typo"),
        ("JF", "Ulverton", far, 3, "JF", "Ulverton", "exact"),
        ("JF", "Riverside", near, 3, "JF", "Riverside", "exact"),
        ("JF", "Easton", near, 300, "JF", "Easton", "exact"),
        ("JF", "Weston", near, 2, "JF", "Weston", "exact"),
        ("JF", "Gaston", near, 190, "JF", "Gaston", "exact"),
        ("JF", "Dover", near, 40, "JF", "Dover", "exact"),
        ("JF", "Dovr", near, 1, "JF", "Dover", "typo"),
        ("JF", "Over", near, 4, "JF", "Over", "exact"),
        ("QB", "Elverton", near, 3, "QB", "Elverton", "exact"),
    ]
    rows = [
        {"state": state, "city": city, "start_lat": lat, "start_lng": lng}
        for state, city, (lat, lng), n_rows, *_ in cases
        for _ in range(n_rows)
    ]
    reports_df = create_table_df(
        spark, "silver_accidents", [*rows, {"city": "Stateless"}]
    )
    mapping_df = reconcile_city_names(reports_df)
    assert_same_rows(
        mapping_df,
        [
            (state, city, *canonical, n_rows)
            for state, city, _, n_rows, *canonical in cases
        ],
    )
    city_counts = dict(
        with_canonical_names(reports_df, mapping_df).groupBy("city").count().collect()
    )
    assert (
        city_counts.items()
        >= {
            "Élverton": 70,
            "Ulverton": 3,
            "Riverside": 3,
            "Elverton": 3,
            "Stateless": 1,
        }.items()
    )
    assert (len(city_counts), city_counts["Dover"], sum(city_counts.values())) == (
        10,
        41,
        len(rows) + 1,
    )


def test_reconciliation_corrects_injected_typos(spark, large_sample_data):
    accidents_df = read_table(spark, large_sample_data, "silver_accidents")
    cities_df = (
        reconcile_city_names(accidents_df)
        .filter("match = 'exact' AND n_rows >= 20")
        .select("state", "city")
    )
    reports_df = accidents_df.join(cities_df, ["state", "city"]).withColumn(
        "truth", col("city")
    )
    typo_expr = expr(
        "overlay(city PLACING if(hash(id) > 0, 'q', '') FROM 2 + pmod(hash(id), 3) FOR 1)"
    )
    reports_df = reports_df.withColumn(
        "city", when(xxhash64("id") % 200 == 0, typo_expr).otherwise(col("city"))
    )
    metrics_df = reports_df.join(
        reconcile_city_names(reports_df), ["state", "city"]
    ).selectExpr(
        "avg(int(canonical_city = truth)) FILTER (WHERE match = 'typo') AS precision",
        "avg(int(canonical_city = truth)) FILTER (WHERE city != truth) AS recall",
    )
    precision, recall = metrics_df.first()
    assert precision > 0.98 and recall > 0.85


def test_compaction_merges_small_files_once_and_preserves_rows(
    spark, tmp_path, bronze, monkeypatch
):
    table = MonthlyAccidentTable(spark, str(tmp_path), retention=timedelta(0))
    for batch_df in (bronze.filter("day(situation_date) % 2 = 0"), bronze):
        table.add_deliveries(batch_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Journal, "append", lambda *_: 1 / 0)
        table.compact()
    assert_same_rows(table.read(), ACCIDENTS.refine(bronze))

    report = compact_and_report(table).collect()
    assert all(
        month.files_before >= month.n_days >= month.files_after == 1 for month in report
    )
    assert (
        len(list(tmp_path.glob("*/load-*")))
        == sum(month.files_before == 1 for month in report)
        < len(report)
    )
    assert_same_rows(table.read(), ACCIDENTS.refine(bronze))
    mtimes_before = get_parquet_mtimes(tmp_path)
    table.compact()
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_partition_far_above_target_size_compacts_to_multiple_files(
    spark, tmp_path, sample_data
):
    table = MonthlyAccidentTable(spark, str(tmp_path))
    table.add_deliveries(
        read_table(spark, sample_data, "bronze_accidents").filter(
            "start_time LIKE '2023-08-1%'"
        )
    )
    (month,) = (
        compact_and_report(table, target_bytes=20_000)
        .filter("month_start IS NOT NULL")
        .collect()
    )
    assert (
        1 < month.files_after <= 1 + month.bytes_after / 10_000
        and month.files_after < month.files_before
    )


def test_every_source_city_is_mapped_once(spark, any_data):
    mapping_df = queries.city_name_reconciliation(spark, any_data)
    expected_sql = """
        SELECT state, city, count(*) FROM (SELECT state, city FROM silver_accidents UNION ALL
        SELECT state, city FROM bronze_accidents) WHERE state || city IS NOT NULL GROUP BY ALL
    """
    assert_same_rows(
        mapping_df.select("state", "city", "n_rows"), sql_rows(any_data, expected_sql)
    )
    assert mapping_df.filter(isnull("canonical_city")).isEmpty()
