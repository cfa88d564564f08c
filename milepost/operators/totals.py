"""Additive aggregates from which counts and means can be derived without rescanning the source rows.

A totals DataFrame has its keys, ``n_rows``, and ``<value>_sum`` and ``<value>_count`` for each
value column. Totals can be summed across batches and multiplied across a join. The latter avoids row
explosion in the many-to-many join of accidents and weather: an id with a million rows on each side
costs one multiplication instead of a trillion joined rows.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    try_divide,
    xxhash64,
)

from milepost.operators.hot_ids import find_hot_ids, salted_join
from milepost.operators.placement import get_target_parallelism

# A row that needs more copies than this is exploded across multiple tasks.
_MAX_COPIES_PER_EXPLODE = 10_000


def totals(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count per key, plus the sum and non-null count of each value column."""
    aggregates = [count("*").alias("n_rows")]
    for value_col in value_cols:
        aggregates.append(
            F.sum(col(value_col).cast("double")).alias(f"{value_col}_sum")
        )
        aggregates.append(count(value_col).alias(f"{value_col}_count"))
    return df.groupBy(*keys).agg(*aggregates)


def merge_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial totals into one row per key."""
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n_rows", *_get_total_columns(df)))
    )


class Side(NamedTuple):
    """One side of a join on ``id``: its rows, grouping keys and value columns to aggregate."""

    rows: DataFrame
    keys: Sequence[str] = ()
    values: Sequence[str] = ()

    def restricted(self, ids: DataFrame, how: str) -> "Side":
        """Return a copy filtered to the given ids (``semi``) or excluding them (``anti``)."""
        return self._replace(rows=self.rows.join(ids, "id", how))

    def needed_columns(self) -> DataFrame:
        """Select the id, key and value columns of the rows with a non-null id."""
        return self.rows.filter(isnotnull("id")).select("id", *self.keys, *self.values)

    def id_totals(self) -> DataFrame:
        """Compute totals by id and keys, as input for :func:`join_totals`."""
        return totals(self.needed_columns(), ["id", *self.keys], self.values)


def aggregate_pairs(left: Side, right: Side) -> DataFrame:
    """Compute totals over the inner join on ``id``, grouped by the keys of both sides.

    Non-skewed ids are joined directly, which shuffles each side once. Hot ids are
    pre-aggregated and their totals multiplied.
    """
    hot_ids = find_hot_ids(left.rows, right.rows)
    if hot_ids is None:
        return _aggregate_joined_rows(left, right)
    non_hot_totals = _aggregate_joined_rows(
        left.restricted(hot_ids, "anti"), right.restricted(hot_ids, "anti")
    )
    hot_left, hot_right = (
        side.restricted(hot_ids, "semi").id_totals() for side in (left, right)
    )
    hot_totals = join_totals(hot_left, hot_right, hot_ids).drop("id")
    return merge_totals(
        non_hot_totals.unionByName(hot_totals), [*left.keys, *right.keys]
    )


def _aggregate_joined_rows(left: Side, right: Side) -> DataFrame:
    joined_df = left.needed_columns().join(right.needed_columns(), "id")
    return totals(joined_df, [*left.keys, *right.keys], [*left.values, *right.values])


def join_totals(
    left: DataFrame, right: DataFrame, hot_ids: DataFrame | None
) -> DataFrame:
    """Derive the totals of the inner join on ``id`` from each side's totals, by id and the keys of both sides.

    Pre-aggregation only merges rows with equal keys, so ``hot_ids`` still need salting.
    """
    products = {
        "n_rows": col("n_left") * col("n_right"),
        **{name: col(name) * col("n_right") for name in _get_total_columns(left)},
        **{name: col(name) * col("n_left") for name in _get_total_columns(right)},
    }
    row_keys = (
        xxhash64(*side.drop("n_rows", *_get_total_columns(side)).columns)
        for side in (left, right)
    )
    renamed_dfs = left.withColumnRenamed("n_rows", "n_left"), right.withColumnRenamed(
        "n_rows", "n_right"
    )
    joined_df = salted_join(*renamed_dfs, hot_ids, *row_keys)
    return joined_df.withColumns(products).drop("n_left", "n_right")


def replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``n_rows`` times and drop that column."""
    n_rows = col("n_rows")
    chunk_starts = sequence(lit(0), n_rows - 1, lit(_MAX_COPIES_PER_EXPLODE))
    chunks_df = (
        df.filter(n_rows > _MAX_COPIES_PER_EXPLODE)
        .withColumn("_start", explode(chunk_starts))
        .repartition(get_target_parallelism(df.sparkSession), *df.columns, "_start")
        .withColumn(
            "n_rows", least(n_rows - col("_start"), lit(_MAX_COPIES_PER_EXPLODE))
        )
        .drop("_start")
    )
    combined_df = df.filter(n_rows <= _MAX_COPIES_PER_EXPLODE).unionByName(chunks_df)
    return combined_df.withColumn("n_rows", explode(sequence(lit(1), n_rows))).drop(
        "n_rows"
    )


def mean(value_col: str) -> Column:
    """Return the mean of a value column from its totals, or null if all its values were null."""
    return try_divide(f"{value_col}_sum", f"{value_col}_count")


def _get_total_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.endswith(("_sum", "_count"))]
