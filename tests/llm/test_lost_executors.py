"""Fault tolerance tests: operators that shuffle must return the same rows with executor loss after every step."""

import pytest

from milepost.llm import queries
from milepost.sources import workspace
from milepost.sources.tables import store
from tests.helpers import assert_same_rows, simulate_executor_loss

QUERIES = [
    queries.embedding_near_dedup,
    queries.suffix_array_dedup,
    queries.minhash_near_dedup,
    queries.substring_dedup,
    queries.source_mix,
]


@pytest.mark.parametrize("query", QUERIES)
def test_result_is_unchanged_after_executor_loss(
    spark, sample_data, monkeypatch, query
):
    def store_with_executor_loss(df, path):
        stored_df = store(df, path)
        simulate_executor_loss(spark)
        return stored_df

    expected = query(spark, sample_data).collect()
    monkeypatch.setattr(workspace, "store", store_with_executor_loss)
    result_df = query(spark, sample_data)
    assert_same_rows(result_df, expected)
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
