"""Approximate aggregations with known error bounds, computed from bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
    trunc,
)

from milepost.functions.numbers import finite_or_null
from milepost.functions.predicates import all_not_null
from milepost.schemas import MEASURES

# 2**14 registers take at most 16 kB and give a standard error of 0.8%.
_HLL_LOG2_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# A frequent-items sketch tracking k items over n rows overcounts by less than this factor times n / k.
_FREQUENT_ITEMS_ERROR = 3
# The sketches of a large scan are merged in this many tasks before the final merge.
_MERGE_TASKS = 256


def build_daily_id_sketches(bronze_df: DataFrame) -> DataFrame:
    """Compute the exact row count and a HyperLogLog sketch of the ids per state and delivery date."""
    return (
        bronze_df.filter(isnotnull("id"))
        .groupBy("state", "situation_date")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("id", _HLL_LOG2_REGISTERS).alias("ids"),
        )
    )


def estimate_distinct_ids_by_month(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ids per state and month from daily sketches. State totals have a null month."""
    return (
        sketches.withColumn("month_start", trunc("situation_date", "month"))
        .groupingSets([["state", "month_start"], ["state"]], "state", "month_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("approx_ids"),
        )
    )


def estimate_weather_quantiles(
    weather: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles of each measure per weather condition.

    Each result is an observed value with a rank error of at most 0.1%. The measures are unpivoted
    after aggregating: with few groups, Spark uses hash aggregation instead of sorting the readings.
    """

    def summarize_measure(measure: str) -> Column:
        value = finite_or_null(col(measure))
        quantiles = percentile_approx(
            value, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
        )
        return struct(
            count(value).alias("n_values"), quantiles.alias("quantiles")
        ).alias(measure)

    percentile_entries = explode(
        map_from_arrays(lit(list(percentiles)), "summary.quantiles")
    )
    return (
        weather.groupBy("weather_condition")
        .agg(*map(summarize_measure, MEASURES))
        .unpivot("weather_condition", list(MEASURES), "measure", "summary")
        .select(
            "weather_condition",
            "measure",
            "summary.n_values",
            percentile_entries.alias("percentile", "approx_value"),
        )
        .select(
            "weather_condition", "measure", "percentile", "n_values", "approx_value"
        )
    )


def find_frequent_streets(
    bronze_df: DataFrame, min_share: float = 0.001, max_error: float = 0.0002
) -> DataFrame:
    """Find streets with at least ``min_share`` of the reports, in one pass and without shuffling by street.

    The sketch never undercounts, and overcounts by at most ``max_error`` of all reports. There are
    therefore no false negatives, and any false positives are close to the threshold.
    """
    address_columns = ("state", "city", "street")
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    partial_sketches = (
        bronze_df.filter(all_not_null(*address_columns))
        .select(
            to_json(array(*address_columns)).alias("place"),
            (spark_partition_id() % _MERGE_TASKS).alias("task"),
        )
        .groupBy("task")
        .agg(
            count("*").alias("n_rows"),
            expr(f"approx_top_k_accumulate(place, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    # Group by a constant key, since an ungrouped approx_top_k_combine fails on an empty partition.
    merged = partial_sketches.groupBy(col("task") >= 0).agg(
        F.sum("n_rows").alias("n_total"),
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
        ).alias("top"),
    )
    return (
        merged.select("n_total", inline("top"))
        .filter(col("count") / col("n_total") >= min_share)
        .withColumn("place", from_json("item", "array<string>"))
        .select(
            *(
                col("place")[index].alias(name)
                for index, name in enumerate(address_columns)
            ),
            col("count").alias("approx_rows"),
            "n_total",
        )
    )
