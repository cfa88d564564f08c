"""Tests that query results can be recomputed after executor loss."""

import pytest

from milepost.gold.queries import mart_pages_serve
from milepost.ml.queries import scaled_feature_vectors
from milepost.spatial.queries import accident_chains
from tests.helpers import assert_same_rows, simulate_executor_loss


@pytest.mark.parametrize(
    "query", [accident_chains, mart_pages_serve, scaled_feature_vectors]
)
def test_queries_with_truncated_lineage_survive_executor_loss(
    spark, awkward_data, query
):
    result_df = query(spark, awkward_data)
    rows_before_loss = result_df.collect()
    simulate_executor_loss(spark)
    assert rows_before_loss
    assert_same_rows(result_df.collect(), rows_before_loss)
