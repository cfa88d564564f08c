"""Tests for per-source word targets and sampling thresholds in a data mix."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, lit, rand

from milepost.llm import queries
from milepost.llm.mixing import (
    weights_by_name,
    round_robin_weights,
    plan_mix,
    repeat_documents,
)
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import check_and_collect, documents, read_stored_rows


def test_redistributes_excess_budget_of_small_source_by_weight(spark):
    # In order, the sources have weights 5, 2, 1 and 5, and contain 10, 0, 900 and 90 words.
    sources = ["B"] * 5 + ["a"] * 2 + ["é"] * 450 + [None] * 45
    rows = [
        (doc_id, None if source == "a" else " one\ttwo\n")
        for doc_id, source in enumerate(sources)
    ]
    docs_df = documents(spark, rows).withColumn("source", lit(sources)[col("doc_id")])
    sampled_words = Counter()
    for row in check_and_collect(plan_mix(docs_df, round_robin_weights(5, 2, 1))):
        sampled_words[row.source, row.source_size, row.target] += row.copies * row.size
        assert row.copies <= 3
    assert sampled_words == {
        ("B", 10, 30): 30,
        ("a", 0, 0): 0,
        ("é", 900, 700): 700,
        (None, 90, 270): 270,
    }


def test_samples_are_exact_and_nested_for_skewed_source(spark):
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "'word' AS text", "if(id < 50000, 'hot', 'cold') AS source"
    )
    small_df, large_df = (
        repeat_documents(plan_mix(docs_df, weights_by_name({"hot": 1}), share=share))
        for share in (0.25, 1.5)
    )
    assert_same_rows(
        small_df.groupBy("source", "copy_no").count(), [("hot", 1, 15_000)]
    )
    assert_same_rows(
        large_df.groupBy("source", "copy_no").count(),
        [("hot", 1, 50_000), ("hot", 2, 40_000)],
    )
    assert small_df.join(large_df.filter("copy_no = 2"), "doc_id", "anti").isEmpty()


def test_meets_budget_when_source_is_mostly_duplicates(spark):
    rows = [(None, "a b")] * 900 + [(doc_id, "c d") for doc_id in range(100)]
    docs_df = (
        documents(spark, rows)
        .withColumn("source", explode(lit(["web", None])))
        .withColumn("row", lit(1))
    )
    row_counts = Counter()
    for row in check_and_collect(plan_mix(docs_df, round_robin_weights(3, 1))):
        row_counts[row.source, row.copies] += row.row
    assert row_counts == {
        ("web", 1): 500,
        ("web", 2): 500,
        (None, 0): 500,
        (None, 1): 500,
    }


def test_samples_duplicates_within_budget_together_and_counts_long_document_in_full(
    spark,
):
    docs_df = documents(
        spark, [(None, "a b")] * 3 + [(1, "long " * 100_000)]
    ).withColumn("source", lit("web"))
    rows = check_and_collect(plan_mix(docs_df, round_robin_weights(1), share=0.9))
    assert len({row.copies for row in rows if row.size == 2}) == 1
    assert [row.copies for row in rows if row.size == 100_000] == [1]


def test_each_source_is_within_half_a_document_of_target_on_sample_data(
    spark, sample_data
):
    rows = queries.source_mix(spark, sample_data).collect()
    texts = read_stored_rows(sample_data, "documents", "doc_id", "text")
    assert_same_rows(
        (row[:2] for row in rows),
        [(doc_id, len(brute_force.WORD.findall(text))) for doc_id, text in texts],
    )
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    shuffled_df = plan_mix(
        queries.read_corpus_table(spark, sample_data).orderBy(rand(1)),
        queries.SOURCE_WEIGHTS,
    )
    assert_same_rows(
        shuffled_df.select("doc_id", "copies"),
        [(row.doc_id, row.copies) for row in rows],
    )
