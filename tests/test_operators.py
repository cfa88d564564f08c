"""Tests for the generic operators against brute-force reference results."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    spark_partition_id,
    year,
)

from milepost.functions.parsing import parse_time
from milepost.operators.components import connected_components
from milepost.operators.hot_ids import find_hot_ids, join_on_id
from milepost.operators.joins import join_lookup, null_safe_anti_join
from milepost.operators.moments import compute_centred_sums
from milepost.operators.ordering import with_row_number, running_sum
from milepost.operators.placement import (
    repartition_small_input,
    filter_without_pushdown,
)
from milepost.operators.totals import (
    Side,
    mean,
    aggregate_pairs,
    replicate_rows,
    totals,
)
from milepost.schemas import MEASURES
from milepost.sources.tables import read_table, create_local_df
from tests.helpers import assert_same_rows, executed_plan, count_rows_per_task


def test_row_numbers_continue_across_range_partitions_and_restart_per_group(
    spark, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3000).selectExpr("if(id < 2900, 'big', 'small') AS kind", "id")
    expected = [(2900 - n, "big", n) for n in range(2900)] + [
        (3000 - n, "small", n) for n in range(2900, 3000)
    ]
    assert_same_rows(with_row_number(df, [desc("id")], within=["kind"]), expected)


def test_running_sum_accumulates_across_buckets(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["a", "a", "b", None]),
            rng.randrange(-200, 200),
            rng.randrange(-3, 4),
        )
        for _ in range(500)
    ]
    expected = {
        (
            key,
            position,
            sum(n for k, p, n in rows if (k, p) == (key, position)),
            sum(n for k, p, n in rows if k == key and p <= position),
            sum(n for k, _, n in rows if k == key),
        )
        for key, position, _ in rows
    }
    sums_df = running_sum(
        create_local_df(spark, rows, "key string, at long, n int"),
        ["key"],
        "at",
        "n",
        span=16,
    )
    assert_same_rows(
        sums_df.select("key", "at", "n", "running_sum", "key_sum"), expected
    )


def test_aggregate_pairs_avoids_join_explosion_on_hot_id(spark):
    left_df = spark.range(2_000_000).selectExpr(
        "'hot' AS id", "nullif(id % 4, 0) AS severity"
    )
    right_df = spark.range(3_000_000).selectExpr("'hot' AS id", "id % 3 = 0 AS is_wet")
    totals_df = aggregate_pairs(
        Side(left_df, values=["severity"]), Side(right_df, ["is_wet"])
    )
    expected = [(True, 2 * 10**12, 2.0), (False, 4 * 10**12, 2.0)]
    assert_same_rows(totals_df.select("is_wet", "n_rows", mean("severity")), expected)


@pytest.mark.parametrize("max_hot_ids", [0, 1000], ids=["joined", "broadcast"])
def test_aggregate_pairs_matches_join_then_aggregate(
    spark, awkward_data, monkeypatch, max_hot_ids
):
    monkeypatch.setattr("milepost.operators.hot_ids._PROBE_SHARE", 1.0)
    monkeypatch.setattr("milepost.operators.hot_ids._MAX_BROADCAST_IDS", max_hot_ids)
    accidents, weather = (
        read_table(spark, awkward_data, name)
        for name in ("silver_accidents", "silver_weather")
    )
    assert find_hot_ids(accidents, weather) is not None
    result_df = aggregate_pairs(
        Side(accidents, ["city"], ["severity"]),
        Side(weather, ["weather_condition"], MEASURES),
    )
    expected = totals(
        accidents.join(weather, "id"),
        ["city", "weather_condition"],
        ["severity", *MEASURES],
    )
    assert result_df.dtypes == expected.dtypes
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    ("key", "hot_ids"),
    [
        ("id DIV 4", []),
        ("if(id % 3 = 0, null, id)", []),
        ("if(id % 50 = 0, -1, id)", ["-1"]),
    ],
)
def test_find_hot_ids_returns_only_high_frequency_non_null_ids(spark, key, hot_ids):
    df = spark.range(200_000).selectExpr(f"string({key}) AS id")
    hot_ids_df = find_hot_ids(df, df)
    assert (
        [] if hot_ids_df is None else [row.id for row in hot_ids_df.collect()]
    ) == hot_ids


def test_join_distributes_every_hot_id_across_tasks(spark, monkeypatch):
    for name, value in {
        "_PROBE_SHARE": 1.0,
        "_ROWS_PER_PART": 3,
        "_MAX_BROADCAST_IDS": 1000,
    }.items():
        monkeypatch.setattr(f"milepost.operators.hot_ids.{name}", value)
    df = spark.range(1500 * 20).selectExpr("string(id % 1500) AS id")
    joined_df = join_on_id(df, df).withColumn("task", spark_partition_id())
    id_stats_df = (
        joined_df.groupBy("id").agg(count("*"), count_distinct("task") > 1).drop("id")
    )
    assert_same_rows(id_stats_df, [(400, True)] * 1500)


def test_salted_join_matches_plain_join(spark, awkward_data, monkeypatch):
    monkeypatch.setattr("milepost.operators.hot_ids._PROBE_SHARE", 1.0)
    monkeypatch.setattr("milepost.operators.hot_ids._ROWS_PER_PART", 7)
    accidents, weather = (
        read_table(spark, awkward_data, name)
        for name in ("silver_accidents", "silver_weather")
    )
    joined_df = join_on_id(accidents, weather)
    expected = accidents.join(weather, "id")
    assert joined_df.dtypes == expected.dtypes
    assert_same_rows(joined_df, expected)


def test_join_distributes_duplicate_rows_across_tasks(spark):
    duplicates_df = spark.range(12_000, numPartitions=1).selectExpr(
        "if(id < 0, 'other', 'hot') AS id"
    )
    rows_per_task = count_rows_per_task(join_on_id(duplicates_df, duplicates_df))
    assert (
        sum(rows_per_task) == 12_000**2 and max(rows_per_task) < sum(rows_per_task) / 3
    )


def test_filter_on_parsed_column_parses_once(spark, awkward_data):
    parsed_df = read_table(spark, awkward_data, "silver_accidents").select(
        parse_time("start_time").alias("at")
    )
    filtered_df = filter_without_pushdown(parsed_df, year("at") > 2022)
    assert executed_plan(filtered_df).count("RLIKE") == 1
    assert_same_rows(filtered_df, parsed_df.filter(year("at") > 2022))


def test_repartitions_only_inputs_with_few_files(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    spark.range(1000, numPartitions=n_cores).write.parquet(str(tmp_path / "rows"))
    multi_file_df = spark.read.parquet(str(tmp_path / "rows"))
    assert repartition_small_input(multi_file_df) is multi_file_df
    assert (
        repartition_small_input(
            spark.read.parquet(multi_file_df.inputFiles()[0])
        ).rdd.getNumPartitions()
        == n_cores
    )


def test_file_with_enough_splits_is_not_repartitioned(spark, tmp_path, set_conf):
    spark.range(100_000, numPartitions=1).selectExpr(
        "xxhash64(id) AS noise"
    ).write.parquet(str(tmp_path / "large"))
    set_conf(
        "spark.sql.files.maxPartitionBytes",
        str(400_000 // spark.sparkContext.defaultParallelism),
    )
    large_df = spark.read.parquet(str(tmp_path / "large")).filter("noise > 0")
    assert repartition_small_input(large_df) is large_df


def test_replicate_rows_distributes_large_counts_across_tasks(spark):
    counts = [("once", 1), (None, 10_000), ("just over", 10_001), ("hot", 345_678)]
    replicated_df = replicate_rows(
        create_local_df(spark, counts, "key string, n_rows long")
    )
    assert_same_rows(replicated_df.groupBy("key").count(), counts)
    assert (
        replicated_df.filter("key = 'hot'")
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_join_lookup_allows_aqe_skew_join(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", "32")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    skewed_df = spark.range(0, 150_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "rand(1) AS value"
    )
    lookup_df = spark.range(1000).groupBy((col("id") % 500).alias("key")).count()
    assert "skew=true" in executed_plan(
        join_lookup(skewed_df, lookup_df, "key").agg(F.sum("value"), F.sum("count"))
    )


def test_null_safe_anti_join_matches_null_keys(spark):
    left_df = create_local_df(
        spark, [("a", 1), (None, 2), (None, 2), ("b", 3)], "key string, n int"
    )
    right_df = create_local_df(spark, [(None,), (None,), ("b",)], "key string")
    assert_same_rows(null_safe_anti_join(left_df, right_df, ["key"]), [("a", 1)])


def test_centred_sums_are_numerically_stable_with_large_mean(spark):
    rng = np.random.default_rng(2)
    x = 1e8 + rng.normal(size=300)
    weights = rng.integers(1, 6, size=300)
    rows = [
        ("key", value, 0.1, weight, 0.0)
        for value, weight in zip(x.tolist(), weights.tolist())
    ]
    points_df = create_local_df(
        spark, rows, "key string, x double, y double, weight long, x_variance double"
    )
    sums = compute_centred_sums(points_df, ["key"]).first()
    assert (sums.n, sums.yy) == (weights.sum(), 0)
    assert sums.xx == pytest.approx(
        np.repeat(x, weights).var() * weights.sum(), rel=1e-6
    )


@pytest.mark.parametrize("edges_at_once", [100, 1_000_000])
def test_connected_components_on_path_star_and_cycle_graphs(spark, edges_at_once):
    path = [(n, n + 1) for n in range(999)]
    star = [(1000, n) for n in range(1001, 2000)]
    cycle = [(2000 + n, 2000 + (n + 1) % 5) for n in range(5)] * 2
    edges_df = create_local_df(
        spark, [*path, *star, *cycle, (3000, 3000)], "a long, b long"
    )
    labels = connected_components(edges_df, edges_at_once).collect()
    assert sorted(node for node, _ in labels) == list(range(2005))
    assert all(node // 1000 == component // 1000 for node, component in labels)
    assert sorted(Counter(component for _, component in labels).values()) == [
        5,
        1000,
        1000,
    ]
