"""Detect hot ids and salt joins on ``id`` so that a skewed key is spread across tasks.

Adaptive query execution (AQE) splits join partitions by input size. It cannot detect that a few
megabytes of one id on each side will produce billions of output rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
)

from milepost.operators.placement import get_target_parallelism
from milepost.sources.tables import create_local_df
from milepost.sources.workspace import materialize

# Broadcast up to this many hot ids; larger sets are materialized and joined.
_MAX_BROADCAST_IDS = 10_000

# An id is hot if it occurs at least this often in a sample of this fraction, i.e. about 1,000 rows or more in total.
_HOT_ID_SAMPLE_THRESHOLD = 10
_PROBE_SHARE = 0.01
# Target number of rows per salt bucket of a hot id.
_ROWS_PER_PART = 1_000


def find_hot_ids(left: DataFrame, right: DataFrame) -> DataFrame | None:
    """Return each ``id`` that would skew a join, with row counts ``n_left`` and ``n_right``, or None if none would.

    Reads only the id column and shuffles a 1% sample. The result is an estimate, but is only used to
    choose between exact plans. An id with 4,000 rows is missed less than once in 10**8 runs.
    """
    ids_df = left.selectExpr("id", "true AS is_left").union(
        right.selectExpr("id", "false")
    )
    sample_counts = (
        ids_df.filter(isnotnull("id"))
        .sample(_PROBE_SHARE, seed=0)
        .groupBy("id")
        .agg(count("*").alias("n"), count_if("is_left").alias("n_left"))
    )
    hot_ids = sample_counts.filter(col("n") >= _HOT_ID_SAMPLE_THRESHOLD).select(
        "id",
        (col("n_left") / _PROBE_SHARE).alias("n_left"),
        (expr("n - n_left") / _PROBE_SHARE).alias("n_right"),
    )
    collected_rows = hot_ids.orderBy("id").take(_MAX_BROADCAST_IDS + 1)
    if len(collected_rows) > _MAX_BROADCAST_IDS:
        return materialize(hot_ids)
    return (
        broadcast(create_local_df(left.sparkSession, collected_rows, hot_ids.schema))
        if collected_rows
        else None
    )


def join_on_id(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join two DataFrames on ``id``, salting hot ids. Both must be read from stored tables.

    Duplicate rows must be distinguishable, so the salt is derived from each row's scan position, which
    is stable across task retries.
    """
    row_id = monotonically_increasing_id()
    return salted_join(left, right, find_hot_ids(left, right), row_id, row_id)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    hot_ids: DataFrame | None,
    left_row_key: Column,
    right_row_key: Column,
) -> DataFrame:
    """Inner join on ``id``, salting hot ids to spread their output across tasks.

    On each side, the rows of a hot id are hashed into salt buckets by a row key that distinguishes them.
    Every combination of a left and a right bucket gets its own join key.
    """
    if hot_ids is None:
        return left.join(right, "id")
    n_partitions = get_target_parallelism(left.sparkSession)
    join_keys = ["id", "_left", "_right"]

    def get_bucket_count(side: str) -> Column:
        return least(
            ceil(col(f"n{side}") / _ROWS_PER_PART), lit(4 * n_partitions)
        ).alias(f"_n{side}")

    def add_salt(
        df: DataFrame, row_key: Column, side: str, other_side: str
    ) -> DataFrame:
        return (
            df.withColumn("_identity", row_key)
            .join(
                hot_ids.select(
                    "id", get_bucket_count(side), get_bucket_count(other_side)
                ),
                "id",
                "left",
            )
            .withColumn(side, expr(f"pmod(xxhash64(_identity), greatest(_n{side}, 1))"))
            .withColumn(
                other_side,
                expr(f"explode(sequence(0, greatest(_n{other_side}, 1) - 1))"),
            )
            .drop("_identity", "_n_left", "_n_right")
            .repartition(n_partitions, *join_keys)
        )

    salted_left = add_salt(left, left_row_key, "_left", "_right")
    return salted_left.join(
        add_salt(right, right_row_key, "_right", "_left"), join_keys
    ).drop("_left", "_right")
