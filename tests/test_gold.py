"""Tests for the gold marts: results, query plans, publishing and pagination."""

from datetime import date
from itertools import product

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, lit

from milepost.functions.duckdb_sql import ACCIDENT_WEATHER_PAIRS, parse_date_sql
from milepost.gold import incremental, paging, queries, serving
from milepost.gold.marts import (
    CALENDAR_MART,
    CITY_MART,
    HOURLY_MART,
    MARTS,
    WEATHER_MART,
    city_accident_side,
    city_weather_side,
    severity_by_place_day_weather,
)
from milepost.gold.publish import publish_marts
from milepost.gold.reconciliation import MartReconciliationError, reconcile
from milepost.silver.catalog import refresh_silver
from milepost.silver.city_names import reconcile_city_names
from milepost.silver.refine import ACCIDENTS, Silver
from milepost.sources.tables import create_local_df
from milepost.sources.targets import (
    CatalogDatabase,
    ParquetFolders,
    SqlDatabase,
    Target,
)
from milepost.sources.workspace import make_unique_name
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    executed_plan,
    count_shuffled_rows,
    create_table_df,
)

SATURDAY = date(2023, 1, 7)


@pytest.fixture
def silver(spark) -> Silver:
    saturday_fields = {
        "start_time": "2023-01-07 23:30:00.9",
        "end_time": "2023-01-07 23:00:00",
        "city": "Névé ",
    }
    accidents = [
        {"id": "a", "severity": 4, "distance_mi_": 1.5, **saturday_fields},
        {"id": "a", "severity": None, **saturday_fields},
        {"id": None, "severity": 1, **saturday_fields},
        {
            "id": "ungraded",
            "start_time": "unknown",
            "end_time": "unknown",
            "state": "JF",
        },
    ]
    weather = [
        {"id": "a", "temperature_f_": 10.0},
        {"id": "a", "temperature_f_": 20.0},
        {"id": None, "weather_condition": "Clear"},
        {"id": "ungraded", "weather_condition": "Fog"},
    ]
    return Silver(
        create_table_df(spark, "silver_accidents", accidents),
        create_table_df(spark, "silver_weather", weather),
    )


@pytest.fixture
def database() -> SqlDatabase:
    # Derby is embedded in the test JVM and opens no port. The credentials are dummy values.
    return SqlDatabase(
        f"jdbc:derby:memory:{make_unique_name('marts')};create=true",
        {"user": "app", "password": "made-up"},
    )


@pytest.fixture(params=["jdbc", "catalog", "folders"])
def target(request, tmp_path, database) -> Target:
    return {
        "jdbc": database,
        "catalog": CatalogDatabase(make_unique_name("marts"), str(tmp_path)),
        "folders": ParquetFolders(str(tmp_path)),
    }[request.param]


def test_marts_return_expected_rows(silver):
    assert_same_rows(
        CITY_MART.build(silver), [("Névé ", SATURDAY, None, 4.0, 4, 15.0, None)]
    )
    assert_same_rows(WEATHER_MART.build(silver), [(None, 4.0, 4)])
    assert_same_rows(HOURLY_MART.build(silver), [(None, 23, 3), ("JF", None, 1)])
    assert_same_rows(
        CALENDAR_MART.build(silver),
        [
            (SATURDAY, 2023, 1, 7, "Saturday", True, 3, 2.5, 1.5, -30.0),
            (*[None] * 5, False, 1, None, None, None),
        ],
    )


def test_place_mart_merges_city_spelling_variants_within_each_state(spark):
    places = [("JF", "Elverton")] * 3 + [
        ("JF", "ELVERTON "),
        ("jf", "Elvetron"),
        ("QB", "Elverton"),
        (None, "Zed"),
    ]
    rows = [
        {
            "id": str(i),
            "state": state,
            "city": city,
            "severity": i,
            "start_lat": "40",
            "start_lng": "-75",
        }
        for i, (state, city) in enumerate(places)
    ]
    silver = Silver(
        create_table_df(spark, "silver_accidents", rows),
        create_table_df(spark, "silver_weather", rows),
    )
    mart_df = severity_by_place_day_weather(
        silver, reconcile_city_names(silver.accidents)
    )
    assert_same_rows(
        mart_df.select("state", "city", "nb_accidents", "avg_severity"),
        [("JF", "Elverton", 5, 2.0), ("QB", "Elverton", 1, 5.0), (None, "Zed", 1, 6.0)],
    )


def test_place_mart_matches_sql_grouped_by_canonical_names(spark, tmp_path, any_data):
    reconcile_city_names(Silver.from_folder(spark, any_data).accidents).write.parquet(
        str(tmp_path / "names")
    )
    reference_sql = f"""
        SELECT coalesce(canonical_state, state) AS state, coalesce(canonical_city, city) AS city,
            {parse_date_sql("start_time")} AS event_date, weather_condition, avg(severity) AS avg_severity,
            count(*) AS nb_accidents, avg(temperature_f_) AS avg_temp, avg(humidity_pct_) AS avg_humidity
        FROM {ACCIDENT_WEATHER_PAIRS} LEFT JOIN '{tmp_path}/names/*.parquet' USING (state, city)
        GROUP BY 1, 2, 3, 4 HAVING count(severity) > 0
    """
    assert_matches_sql(
        queries.mart_severity_by_place_day_weather(spark, any_data),
        any_data,
        reference_sql,
    )


def test_city_mart_shuffles_each_table_once_unless_ids_are_skewed(
    spark, sample_data, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    silver = Silver.from_folder(spark, sample_data)
    skewed_silver = Silver(
        *(df.withColumn("id", expr("if(hash(id) % 3 = 0, 'hot', id)")) for df in silver)
    )
    baseline_plan, skewed_plan = (
        executed_plan(CITY_MART.build(tables)) for tables in (silver, skewed_silver)
    )
    assert (
        baseline_plan.count("Exchange") == 3
        and "HashAggregate(keys=[id" not in baseline_plan
    )
    assert "HashAggregate(keys=[id" in skewed_plan


def test_marts_prune_columns_and_avoid_python_udfs(spark, sample_data, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    plans = {
        mart: executed_plan(mart.build(Silver.from_folder(spark, sample_data)))
        for mart in MARTS
    }
    assert "ReadSchema: struct<id:string,severity:int>" in plans[WEATHER_MART]
    assert "ReadSchema: struct<start_time:string,state:string>" in plans[HOURLY_MART]
    assert plans[CITY_MART].count("PushedFilters: [IsNotNull(id)]") == 2
    assert (
        plans[HOURLY_MART].count("Exchange")
        == plans[CALENDAR_MART].count("Exchange")
        == 1
    )
    assert not any("Python" in plan for plan in plans.values())


def test_published_marts_round_trip_and_overwrite_existing_data(spark, silver, target):
    publish_marts(
        Silver(silver.accidents.union(silver.accidents), silver.weather), target
    )
    outcomes = publish_marts(silver, target)
    assert [(outcome.n_rows, outcome.nb_accidents) for outcome in outcomes] == [
        (1, 4),
        (2, 4),
        (1, 4),
        (2, 4),
    ]
    for mart in MARTS:
        assert_same_rows(target.read(spark, mart.name), mart.build(silver))
    assert "made-up" not in repr(target)


def test_jdbc_overwrite_leaves_no_duplicates_after_task_retry(
    spark, database, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc
    modes_per_attempt = iter([["overwrite", "append"], ["overwrite"]])

    def write_duplicates_on_first_attempt(writer, url, table, mode, properties):
        for mode in next(modes_per_attempt):
            original_jdbc(writer, url, table, mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_duplicates_on_first_attempt)
    database.overwrite("numbers", spark.range(5))
    assert database.count_and_sum(spark, "numbers", "id") == (5, 10)


def test_publish_continues_after_mart_failure(tmp_path, silver):
    outcomes = publish_marts(
        Silver(silver.accidents, silver.weather.drop("id")),
        ParquetFolders(str(tmp_path)),
    )
    assert [outcome.status for outcome in outcomes] == [
        "failed",
        "written",
        "failed",
        "written",
    ]
    assert "id" in outcomes[0].error


def test_from_catalog_raises_on_missing_silver_table(spark, tmp_path):
    database_name = make_unique_name("silver")
    refresh_silver(
        create_table_df(spark, "bronze_accidents", []),
        database_name,
        str(tmp_path),
        tables=[ACCIDENTS],
    )
    with pytest.raises(AnalysisException, match="silver_weather"):
        Silver.from_catalog(spark, database_name)


def test_reconciliation_fails_when_mart_is_missing_rows(silver):
    marts = {mart: mart.build(silver) for mart in MARTS}
    assert reconcile(silver, marts).first() == (CITY_MART.name, 4, 1, 2, 1, 4)
    with pytest.raises(MartReconciliationError, match=HOURLY_MART.name):
        reconcile(silver, marts | {HOURLY_MART: marts[HOURLY_MART].filter("hour = 23")})


@pytest.mark.parametrize("is_numbered", [False, True])
def test_offset_and_keyset_pagination_return_each_row_once_in_order(spark, is_numbered):
    sorted_rows = list(product(["B", "a", "Ａ", "\U0001f6a7", None], [SATURDAY, None]))
    mart_df, keys = create_local_df(
        spark, sorted_rows[::-1], "city string, day date"
    ), ["city", "day"]
    mart_df = paging.with_row_numbers(mart_df, keys) if is_numbered else mart_df
    offset_rows = [
        row
        for offset in range(0, 15, 3)
        for row in paging.page_at_offset(mart_df, keys, offset, 3).collect()
    ]
    assert offset_rows == [(row_no, *key) for row_no, key in enumerate(sorted_rows, 1)]

    keyset_rows = [("", SATURDAY)]
    while page := paging.page_after_key(mart_df, keys, keyset_rows[-1], 3).collect():
        keyset_rows += [row[1:] for row in page]
    assert keyset_rows[1:] == sorted_rows


def test_paginating_numbered_mart_avoids_sort(spark, silver, target, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    publish_marts(silver, target, numbered=True)
    stored_df = target.read_for_paging(spark, HOURLY_MART.name)
    page = paging.page_at_offset(stored_df, HOURLY_MART.keys, offset=1, limit=5)
    assert "GreaterThanOrEqual(row_no,2)" in executed_plan(
        page
    ) and "Window" not in executed_plan(page)
    assert_same_rows(page, [(2, None, 23, 3)])
    assert_same_rows(
        paging.page_after_key(stored_df, HOURLY_MART.keys, ["JF", None]),
        [(1, None, 23, 3)],
    )


def test_read_page_pushes_filter_down_to_database_by_default(
    spark, sample_data, database, set_conf
):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    silver = Silver.from_folder(spark, sample_data)
    publish_marts(silver, database)
    offset_page = serving.read_page(spark, database, CITY_MART.route, offset=4000)
    keyset_page = serving.read_page(
        spark,
        database,
        CITY_MART.route,
        last_key=offset_page.orderBy("row_no").tail(1)[0][1:4],
    )
    assert "GreaterThanOrEqual(row_no,4001)" in executed_plan(offset_page)
    assert "GreaterThanOrEqual(row_no,4011)" in executed_plan(keyset_page)
    expected = paging.page_at_offset(CITY_MART.build(silver), CITY_MART.keys, 4010)
    assert_same_rows(keyset_page.drop("row_no"), expected.drop("row_no"))
    published_df = spark.read.jdbc(
        database.url, CITY_MART.name, properties=dict(database.options)
    )
    assert published_df.columns == CITY_MART.build(silver).columns
    with pytest.raises(ValueError, match="unknown route"):
        serving.read_page(spark, database, "/nothing")


def test_failed_write_preserves_published_table(spark, database, caplog):
    database.overwrite(
        "numbers",
        spark.range(3).selectExpr("id", "if(id = 0, double('NaN'), 1) AS share"),
    )
    assert "1 values that are NaN" in caplog.text
    smallint_database = SqlDatabase(
        database.url, {**database.options, "createTableColumnTypes": "id SMALLINT"}
    )
    with pytest.raises(Exception, match="SMALLINT"):
        smallint_database.overwrite("numbers", spark.range(10**6, 10**6 + 1))
    assert_same_rows(database.read(spark, "numbers"), [(0, None), (1, 1.0), (2, 1.0)])


def test_logged_requests_are_validated_and_served(spark, tmp_path, silver):
    route = HOURLY_MART.route
    cases = {
        (route, None, None): ("ok", 0, 10),
        (route, "1", "100"): ("ok", 1, 100),
        (route, "2", "5"): ("ok", 2, 5),
        (route, "0", "0"): ("ok", 0, 0),
        (route, "-1", "101"): ("bad_offset", None, None),
        (route, "0", "101"): ("bad_limit", None, None),
        ("/nothing", "x", None): ("unknown_route", None, None),
    }
    request_rows = [(request_id, *params) for request_id, params in enumerate(cases)]
    requests_df = create_local_df(
        spark,
        request_rows,
        "request_id long, route string, offset_text string, limit_text string",
    )
    expected = [
        (request_id, *result) for request_id, result in enumerate(cases.values())
    ]
    assert_same_rows(serving.validate_requests(requests_df).drop("route"), expected)
    serving.store_numbered_marts(silver, ParquetFolders(str(tmp_path)))
    responses_df = serving.serve_requests(
        spark, requests_df, ParquetFolders(str(tmp_path))
    )
    assert_same_rows(
        responses_df.select("request_id", "row_no", "state", "hour", "nb_accidents"),
        [(0, 1, "JF", None, 1), (0, 2, None, 23, 3), (1, 2, None, 23, 3)],
    )


def test_small_batch_shuffle_size_does_not_scale_with_history(
    spark, tmp_path, set_conf
):
    def make_silver(start: int, stop: int) -> Silver:
        common_fields = {
            "start_time": "2023-01-07 08:00:00",
            "severity": 2,
            "temperature_f_": 1.0,
            "humidity_pct_": 1.0,
        }
        df = spark.range(start, stop).selectExpr(
            "string(id) AS id", "string(id) AS city", "'' AS weather_condition"
        )
        return Silver(
            *[
                df.withColumns(
                    {name: lit(value) for name, value in common_fields.items()}
                )
            ]
            * 2
        )

    def measure_batch_shuffle(n_history_rows: int) -> int:
        def add_batch(silver: Silver, batch_id: int) -> None:
            totals.add(
                city_accident_side(silver.accidents),
                city_weather_side(silver.weather),
                batch_id,
            )

        totals = incremental.PairTotals(spark, str(tmp_path / str(n_history_rows)))
        add_batch(make_silver(0, n_history_rows), 0)
        return count_shuffled_rows(
            spark,
            lambda: add_batch(make_silver(n_history_rows - 5, n_history_rows + 5), 1),
        )

    set_conf("spark.sql.autoBroadcastJoinThreshold", "100k")
    assert (
        0 < measure_batch_shuffle(50_000) <= 1.2 * measure_batch_shuffle(5_000) < 1_000
    )


def test_large_offset_avoids_top_k_plan(spark):
    page = paging.page_at_offset(
        spark.range(50_000).selectExpr("-id AS key"), ["key"], offset=49_995
    )
    assert_same_rows(
        page, [(row_no, row_no - 50_000) for row_no in range(49_996, 50_001)]
    )
    assert "TakeOrdered" not in executed_plan(page)


@pytest.mark.parametrize("arguments", [{"offset": -1}, {"limit": -1}, {"limit": 101}])
def test_rejects_out_of_range_offset_or_limit(spark, arguments):
    with pytest.raises(ValueError):
        paging.page_at_offset(spark.range(1), ["id"], **arguments)


def test_page_defaults_and_limits(spark):
    assert paging.page_at_offset(spark.range(50), ["id"]).count() == 10
    assert paging.page_after_key(spark.range(50), ["id"], [3], limit=0).isEmpty()
    with pytest.raises(ValueError):
        paging.page_after_key(spark.range(1), ["id"], [0], limit=101)


def test_batch_updates_only_affected_days_and_is_idempotent(spark, tmp_path, silver):
    table = incremental.create_calendar_mart(silver.accidents, str(tmp_path))
    undated_df = create_table_df(
        spark,
        "bronze_accidents",
        [{**dict.fromkeys(ACCIDENTS.required, "unknown"), "severity": "3"}],
    )
    for _ in range(2):
        incremental.add_to_calendar_mart(table, undated_df, batch="2023-07")
    mart_df = incremental.read_calendar_mart(table).select(
        "event_date", "nb_accidents", "avg_severity"
    )
    assert_same_rows(mart_df, [(SATURDAY, 3, 2.5), (None, 2, 3.0)])
    assert spark.read.parquet(f"{tmp_path}/{table.folders_in_use()[-1]}").count() == 1


def test_late_record_without_severity_restates_count_but_not_mean(spark, silver):
    base_row = dict.fromkeys(ACCIDENTS.required, "unknown")
    late_rows = [
        {**base_row, "start_time": start}
        for start in ("2023-01-07 08:00:00", "2023-01-08 08:00:00", "unknown")
    ]
    restated_df = incremental.find_restated_days(
        silver.accidents, create_table_df(spark, "bronze_accidents", late_rows)
    )
    assert_same_rows(restated_df, [(SATURDAY, 3, 4, 2.5, 2.5)])
