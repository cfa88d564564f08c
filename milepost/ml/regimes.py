"""Weather regimes: k-means clusters of the standardised measures, more stable than grouping by condition text."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    expr,
    lit,
    stddev_pop,
    struct,
)

from milepost.functions.numbers import array_argmax, is_finite
from milepost.functions.predicates import all_of
from milepost.ml.examples import SEED
from milepost.ml.layout import fixed_layout, stable
from milepost.schemas import MEASURES
from milepost.sources.tables import create_local_df
from milepost.sources.workspace import materialize

_MAX_ITERATIONS = 50
# K-means converges when no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01


def filter_complete_readings(weather: DataFrame) -> DataFrame:
    """Return ``id`` and the four measures for rows where all four are finite."""
    return weather.filter(all_of(map(is_finite, MEASURES))).select("id", *MEASURES)


@dataclass(frozen=True)
class WeatherRegimes:
    """Each measure's mean and standard deviation, and the regime centroids as z-scores, coldest first."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]
    centres: tuple[tuple[float, ...], ...] = ()

    @classmethod
    def fit(
        cls, readings: DataFrame, n_regimes: int = 6, seed: int = SEED
    ) -> "WeatherRegimes":
        """Fit on the output of :func:`filter_complete_readings`, aggregating duplicates into weighted points."""
        moments = readings.agg(
            array(*map(avg, MEASURES)), array(*map(stddev_pop, MEASURES))
        ).first()
        means, stddevs = (
            tuple(stable(value or 0.0) for value in values) for values in moments
        )
        points = materialize(
            readings.groupBy(*MEASURES).agg(count("*").alias("weight"))
        )
        n_points = points.count()
        z_scores = cls(means, stddevs)._standardised()
        if n_points <= n_regimes:
            centroids = [row[0] for row in points.select(z_scores).collect()]
        else:
            with fixed_layout(points, n_points) as cached_points:
                centroids = _fit_k_means(
                    cached_points.withColumn("_scores", z_scores), n_regimes, seed
                )
        return cls(means, stddevs, tuple(sorted(map(tuple, centroids))))

    def _standardised(self) -> Column:
        z_scores = (
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(MEASURES, self.means, self.deviations)
        )
        return array(*z_scores)

    def assign(self, readings: DataFrame) -> DataFrame:
        """Add ``regime``, the index of the nearest centroid."""
        scored = _with_closeness(
            readings.withColumn("_scores", self._standardised()), self.centres
        )
        return scored.select(
            *readings.columns, array_argmax("_closeness").alias("regime")
        )

    def centre_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per regime with its centroid in the measures' original units."""
        unscaled_centroids = (
            np.array(centroid) * self.deviations + self.means
            for centroid in self.centres
        )
        rows = [
            (regime, *centroid) for regime, centroid in enumerate(unscaled_centroids)
        ]
        return create_local_df(
            spark,
            rows,
            "regime int, " + ", ".join(f"{name} double" for name in MEASURES),
        )


def _with_closeness(
    points: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    def neg_squared_distance(centroid: Sequence[float]) -> Column:
        return -expr(
            " + ".join(
                f"pow(_scores[{axis}] - {coord!r}D, 2)"
                for axis, coord in enumerate(centroid)
            )
        )

    return points.withColumn(
        "_closeness", array(*map(neg_squared_distance, centroids)).cast("array<double>")
    )


def _fit_k_means(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    kmeans = KMeans(
        k=k, weightCol="weight", maxIter=_MAX_ITERATIONS, tol=_TOLERANCE, seed=seed
    )
    model = kmeans.fit(points.withColumn("features", array_to_vector(col("_scores"))))
    centroids = [
        [stable(value) for value in centroid] for centroid in model.clusterCenters()
    ]
    # With few points, k-means|| can leave a cluster empty. Reseed it at the point farthest from its nearest centroid.
    while len(means := _compute_centroids(points, centroids)) < k:
        distances = _with_closeness(points, means).select(
            -array_max("_closeness"), "_scores"
        )
        distance, farthest = distances.agg(F.max(struct("*"))).first()[0]
        if not distance or farthest in centroids:
            return means
        centroids = [*means, farthest]
    return centroids


def _compute_centroids(
    points: DataFrame, centroids: Sequence[Sequence[float]]
) -> list[list[float]]:
    """Assign points to their nearest centroid and return the weighted mean of each non-empty cluster."""
    means = (
        expr(f"sum(_scores[{axis}] * weight) / sum(weight)")
        for axis in range(len(MEASURES))
    )
    clusters = (
        _with_closeness(points, centroids)
        .groupBy(array_argmax("_closeness"))
        .agg(*means)
    )
    return sorted([stable(value) for value in row[1:]] for row in clusters.collect())
