"""Helpers for reproducible training: Spark's seeded algorithms still depend on partitioning and row order."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

_ROWS_PER_PARTITION = 250_000
# Small inputs are still spread over a few cores, as long as each partition gets this many rows.
_MIN_ROWS_PER_PARTITION = 10_000
_FEW_PARTITIONS = 8
# Each partition sends its own statistics on every pass, so cap the count and let partitions grow instead.
_MAX_PARTITIONS = 50_000


@contextmanager
def fixed_layout(
    rows: DataFrame, n_rows: int, order: Sequence[Column | str] = ()
) -> Iterator[DataFrame]:
    """Yield a cached DataFrame with deterministic partitioning and row order.

    The layout depends only on row values, not on input files, cluster size or retries.
    Each partition is sorted by ``order`` first.
    """
    small_input_partitions = min(_FEW_PARTITIONS, n_rows // _MIN_ROWS_PER_PARTITION)
    large_input_partitions = min(
        _MAX_PARTITIONS, math.ceil(n_rows / _ROWS_PER_PARTITION)
    )
    n_partitions = max(1, small_input_partitions, large_input_partitions)
    row_hash = xxhash64(*rows.columns)
    cached_df = (
        rows.repartition(n_partitions, row_hash)
        .sortWithinPartitions(*order, row_hash, *rows.columns)
        .persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def stable(statistic: float) -> float:
    """Round to 12 significant digits to remove floating-point noise caused by task completion order."""
    return float(f"{statistic:.12g}")
