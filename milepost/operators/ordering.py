"""Order-dependent operators that avoid sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    count,
    first,
    floor,
    isnotnull,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from milepost.sources.workspace import materialize


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the ``order_by`` columns of the highest-sorting row per key, with nulls sorting lowest.

    Uses an aggregate instead of a ranking window, so each task shuffles only one row per key. Additional
    ``aggregates`` are computed over all rows of the key and appended. Also supports streaming DataFrames.
    """
    agg_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by)).alias("_greatest"), *aggregates
    )
    return agg_df.select(
        *("_greatest.*" if name == "_greatest" else name for name in agg_df.columns)
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``row_no``, a 1-based row number over a total order that restarts for each ``within`` group.

    Rows are range partitioned, sorted and materialized so that retries cannot change partition boundaries.
    A row's number is its position in its partition plus the sizes of the preceding partitions. ``within``
    is intended for a few non-null groups, as the broadcast holds one row per partition and group.
    """
    sorted_df = materialize(
        df.repartitionByRange(*within, *order_by)
        .sortWithinPartitions(*within, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    n_preceding = F.sum("_size").over(
        Window.partitionBy(*within).orderBy("_range")
    ) - col("_size")
    offsets_df = (
        sorted_df.groupBy("_range", *within)
        .agg(count("*").alias("_size"), F.min("_place").alias("_first_place"))
        .select("_range", *within, (n_preceding - col("_first_place")).alias("_shift"))
    )
    return sorted_df.join(broadcast(offsets_df), ["_range", *within]).select(
        (col("_place") + col("_shift") + 1).alias("row_no"), *df.columns
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    span: int = 65_536,
) -> DataFrame:
    """Sum a value per key and integer position, and add its ``running_sum`` and per-key total ``key_sum``.

    Each key is split into buckets of ``span`` positions that are summed in parallel. Each bucket
    starts with an offset row holding the sum of all preceding buckets. For any key, a task therefore
    sorts at most ``span`` rows, or one row per bucket.
    """
    position_sums = (
        df.groupBy(*keys, position_col)
        .agg(F.sum(value_col).alias(value_col))
        .withColumn("_stretch", floor(col(position_col) / span))
    )
    offset_window = Window.partitionBy(*keys).orderBy("_stretch")
    bucket_offsets = (
        position_sums.groupBy(*keys, "_stretch")
        .agg(F.sum(value_col).alias("_sum"))
        .select(
            *keys,
            "_stretch",
            (F.sum("_sum").over(offset_window) - col("_sum")).alias(value_col),
            F.sum("_sum").over(Window.partitionBy(*keys)).alias("key_sum"),
        )
    )
    sum_window = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy(asc_nulls_first(position_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        position_sums.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumns(
            {
                "running_sum": F.sum(value_col).over(sum_window),
                "key_sum": first("key_sum").over(sum_window),
            }
        )
        .filter(isnotnull(position_col))
        .drop("_stretch")
    )
