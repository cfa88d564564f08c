"""Join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(
        lambda left, right: left.unionByName(right, allow_missing_columns), dfs
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join to an aggregate with one row per key, while still allowing Spark to split skewed partitions.

    Adaptive query execution only splits a skewed join when both sides come directly from a shuffle.
    An aggregate on the join key would propagate its partitioning and prevent that, so the rebalance
    hint discards this partitioning.
    """
    return df.join(lookup_df.hint("rebalance"), on, how)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that both sides are shuffled. Use for tables that grow with the input.

    Spark chooses to broadcast based on compressed size, but builds the table uncompressed on the driver and
    retains it until its plan is garbage collected. This memory use accumulates over a chain of joins.
    """
    return df.hint("merge")


def rows_in(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in ``other``, using a null-safe semi join."""
    return _filter_by_keys(df, other, keys, "left_semi")


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys do not occur in ``other``, using a null-safe anti join."""
    return _filter_by_keys(df, other, keys, "left_anti")


def _filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(*(col(key).alias(f"_other_{key}") for key in keys))
    return df.join(other_keys, [equal_null(key, f"_other_{key}") for key in keys], how)
