"""Frequency-weighted variances and covariances."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, covar_pop, expr, var_pop


def compute_centred_sums(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the total weight ``n`` and the weighted centred sums ``xx``, ``yy`` and ``xy`` per key.

    Each point has finite ``x`` and ``y`` and an integer ``weight``. ``x_variance`` is the variance of x
    among the rows the point represents, or 0 if they are equal.

    Spark's numerically stable variance does not support weights, and raw sums of squares suffer from
    catastrophic cancellation. Variance is therefore computed per distinct weight, and these few groups
    are pooled around their overall mean. ``xx`` and ``yy`` are exactly 0 for constant input.
    """
    group_stats = points.groupBy(*keys, "weight").agg(
        F.sum("weight").alias("n"),
        avg("x").alias("x"),
        avg("y").alias("y"),
        var_pop("x").alias("xx"),
        var_pop("y").alias("yy"),
        covar_pop("x", "y").alias("xy"),
        avg("x_variance").alias("x_variance"),
        *(F.min(axis).alias(f"min_{axis}") for axis in "xy"),
        *(F.max(axis).alias(f"max_{axis}") for axis in "xy"),
    )
    window = Window.partitionBy(*keys)
    deviations = {
        f"d{axis}": col(axis)
        - F.sum(col(axis) * col("n")).over(window) / F.sum("n").over(window)
        for axis in "xy"
    }
    return (
        group_stats.withColumns(deviations)
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n"),
            expr(
                "if(min(min_x) = max(max_x), 0, sum(n * (xx + dx * dx))) + sum(n * x_variance)"
            ).alias("xx"),
            expr("if(min(min_y) = max(max_y), 0, sum(n * (yy + dy * dy)))").alias("yy"),
            expr("sum(n * (xy + dx * dy))").alias("xy"),
        )
    )
