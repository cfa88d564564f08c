"""Tests for the severity classifier: exact checks for deterministic outputs and holdout metrics otherwise."""

import math
from datetime import date

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from milepost.functions.parsing import parse_integer
from milepost.ml import features, queries
from milepost.ml.duckdb_sql import LABELLED_ROWS
from milepost.ml.examples import (
    FEATURES,
    count_labelled_per_id,
    build_labelled_rows,
    assign_split,
    materialize_examples,
)
from milepost.ml.promotion import ModelVersions, promote_if_better
from milepost.schemas import MEASURES, PLACE_COLUMNS
from milepost.silver.duckdb_sql import SILVER_ACCIDENTS_BUILD, SILVER_WEATHER_BUILD
from milepost.silver.refine import Silver
from milepost.sources import workspace
from milepost.sources.journal import Journal
from milepost.sources.tables import read_table, store
from tests.helpers import assert_same_rows, executed_plan, count_rows_per_task, sql_rows

TRAIN_ROWS = f"(FROM {LABELLED_ROWS} WHERE event_date < DATE '2023-01-01')"
TEST_ROWS = f"(FROM {LABELLED_ROWS} WHERE event_date >= DATE '2023-01-01')"


def _build_known_places_filter(source_sql: str) -> str:
    return " AND ".join(
        f"{name} IN (SELECT {name} FROM {source_sql})" for name in PLACE_COLUMNS
    )


@pytest.fixture
def is_informative(any_data, sample_data) -> bool:
    return any_data == sample_data


@pytest.fixture(scope="module")
def examples(spark, awkward_data):
    return materialize_examples(Silver.from_folder(spark, awkward_data))


def test_split_groups_by_id_and_assigns_about_80_percent_to_train(spark, any_data):
    assignments = queries.train_test_split(spark, any_data).collect()
    expected = sql_rows(
        any_data, f"SELECT id, count(*) FROM {LABELLED_ROWS} GROUP BY id"
    )
    assert_same_rows((row[:2] for row in assignments), expected)
    assert abs(
        sum(row.split == "train" for row in assignments) - 0.8 * len(assignments)
    ) <= 2 * math.sqrt(len(assignments))


def test_split_assignment_depends_only_on_id_and_seed(spark):
    ids_df = spark.range(2000).selectExpr("string(id) AS id")
    assignments = set(ids_df.withColumn("split", assign_split()).collect())
    assert (
        set(
            ids_df.filter("id > '5'")
            .repartition(7)
            .withColumn("split", assign_split())
            .collect()
        )
        < assignments
    )
    assert (
        set(ids_df.withColumn("split", assign_split(seed=1)).collect()) != assignments
    )


def test_encoder_matches_string_indexer_and_standard_scaler(spark, sample_data):
    silver = Silver.from_folder(spark, sample_data)
    labelled_df = build_labelled_rows(silver)
    index_cols = [f"{name}_idx" for name in PLACE_COLUMNS]
    stages = [
        StringIndexer(inputCols=PLACE_COLUMNS, outputCols=index_cols),
        VectorAssembler(inputCols=[*index_cols, *MEASURES], outputCol="numbers"),
        StandardScaler(inputCol="numbers", outputCol="scaled"),
    ]
    expected = (
        Pipeline(stages=stages)
        .fit(labelled_df)
        .transform(labelled_df)
        .select("id", vector_to_array(col("scaled")))
    )
    encoder = features.FeatureEncoder.fit(materialize_examples(silver))
    assert_same_rows(encoder.encode(labelled_df).select("id", "features"), expected)


def test_hot_id_examples_are_distributed_across_tasks(spark, sample_data, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_id = expr("if(pmod(hash(id), 3) = 0, 'hot', id)")
    silver = Silver(
        *(
            df.withColumn("id", skewed_id)
            for df in Silver.from_folder(spark, sample_data)
        )
    )
    examples = count_labelled_per_id(
        silver, ["event_date", "severity", *PLACE_COLUMNS], MEASURES
    )
    rows_per_task = count_rows_per_task(examples)
    assert max(rows_per_task) < sum(rows_per_task) / 2
    checksum = F.hash("id", "severity", *FEATURES).cast("long")
    assert_same_rows(
        examples.agg(F.sum("n_rows"), F.sum(checksum * col("n_rows"))),
        build_labelled_rows(silver).agg(count("*"), F.sum(checksum)),
    )


def test_index_over_broadcast_limit_falls_back_to_shuffle_join(
    examples, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    encoder = features.FeatureEncoder.fit(examples)
    broadcast_join_df = encoder.encode(examples)
    monkeypatch.setattr(
        features, "MAX_BROADCAST_BYTES", encoder.index_bytes["city"] - 1
    )
    shuffle_join_df = encoder.encode(examples)
    assert [
        executed_plan(df).count("BroadcastHashJoin")
        for df in (broadcast_join_df, shuffle_join_df)
    ] == [4, 3]
    assert_same_rows(shuffle_join_df, broadcast_join_df)


def test_candidate_is_promoted_only_if_f1_improves(
    spark, tmp_path, any_data, is_informative
):
    registry = ModelVersions(spark, str(tmp_path))
    silver = Silver.from_folder(spark, any_data)
    bronze = read_table(spark, any_data, "bronze_accidents")
    current, candidate = promote_if_better(
        registry, silver, bronze, date(2023, 12, 1)
    ).collect()
    row_counts_sql = f"""
        WITH new_pairs AS (
            WITH silver_accidents AS ({SILVER_ACCIDENTS_BUILD}), silver_weather AS ({SILVER_WEATHER_BUILD})
            FROM {LABELLED_ROWS}
        ), seen AS (
            SELECT id FROM {LABELLED_ROWS}
            UNION SELECT id FROM bronze_accidents WHERE situation_date < DATE '2023-12-01' AND id IS NOT NULL
        )
        SELECT (SELECT count(*) FROM {LABELLED_ROWS}), count(*) FILTER (id IN (FROM seen)),
            count(*) FILTER (id NOT IN (FROM seen) AND {_build_known_places_filter(LABELLED_ROWS)})
        FROM new_pairs
    """
    [(n_old_train, n_new_train, n_scored)] = sql_rows(any_data, row_counts_sql)
    assert (current[:3], candidate[:3]) == (
        ("current", n_old_train, n_scored),
        ("candidate", n_old_train + n_new_train, n_scored),
    )
    assert (
        candidate.is_live
        == (not current.is_live)
        == (n_scored > 0 and candidate.f1 > current.f1)
    )
    assert not is_informative or all(
        model.f1 > model.baseline_f1 for model in (current, candidate)
    )
    record = Journal(spark, str(tmp_path / "_live")).last()
    assert (
        record["f1"][registry.live()]
        == (candidate if candidate.is_live else current).f1
    )


def test_promotion_materializes_old_and_new_examples_once_each(
    spark, awkward_data, examples, monkeypatch
):
    def store_spy(df, path):
        stored_tables.append(table := store(df, path))
        return table

    stored_tables = []
    new_examples = materialize_examples(
        Silver.from_bronze(read_table(spark, awkward_data, "bronze_accidents"))
    )
    monkeypatch.setattr(workspace, "store", store_spy)
    queries.severity_model_promotion(spark, awkward_data)
    assert [
        table.count() for table in stored_tables if "severity" in table.columns
    ] == [examples.count(), new_examples.count()]
