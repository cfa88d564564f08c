"""Predict how long an accident will block the road.

Durations are heavily skewed and feature effects are multiplicative, so a ridge regression is fitted
to log duration. Its predictions approximate the median duration, which minimises absolute error.
The regression is solved from the normal equations in a single pass.
"""

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    rint,
    weekday,
)

from milepost.functions.numbers import finite_or_null
from milepost.functions.parsing import parse_time
from milepost.operators.placement import filter_without_pushdown
from milepost.schemas import SEVERITY_LEVELS

# Longer durations come from reports that were never closed, not from blocked roads.
MAX_MINUTES = 1440
# Fallback prediction when there is no training data.
DEFAULT_MINUTES = 45.0

_ONE_SECOND = 1 / 60
_RIDGE_PENALTY = 0.01
_STATE_HASH_BUCKETS = 256


def prepare_clearance_examples(accidents: DataFrame) -> DataFrame:
    """Return accidents with a plausible ``duration_min``, including ``started_at`` and the model inputs."""
    parsed = accidents.withColumns(
        {"started_at": parse_time("start_time"), "ended_at": parse_time("end_time")}
    )
    minutes = (col("ended_at") - col("started_at")).cast("long") / 60
    examples = parsed.select(
        "id",
        "severity",
        "distance_mi_",
        "state",
        "started_at",
        minutes.alias("duration_min"),
    )
    return filter_without_pushdown(
        examples, (col("duration_min") > 0) & (col("duration_min") <= MAX_MINUTES)
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector. Hashing states needs no vocabulary and handles unseen or null values."""
    distance = finite_or_null(col("distance_mi_"))
    features = {
        "log_distance": log1p(greatest(distance, lit(0.0))),
        "no_distance": distance.isNull(),
        **{
            f"severity_{level}": expr(f"severity <=> {level}")
            for level in SEVERITY_LEVELS
        },
        **{f"hour_{hour}": expr(f"start_hour = {hour}") for hour in range(24)},
        **{f"weekday_{day}": expr(f"start_weekday = {day}") for day in range(7)},
    }
    hasher = FeatureHasher(
        inputCols=["state"], outputCol="state_slots", numFeatures=_STATE_HASH_BUCKETS
    )
    assembler = VectorAssembler(
        inputCols=[*features, "state_slots"], outputCol="features"
    )
    with_time = df.withColumns(
        {"start_hour": F.hour("started_at"), "start_weekday": weekday("started_at")}
    )
    return (
        PipelineModel([hasher, assembler])
        .transform(with_time.withColumns(features))
        .select(*df.columns, "features")
    )


@dataclass(frozen=True)
class ClearanceModel:
    """Predicts clearance time in minutes from severity, affected distance, state, and start hour and weekday."""

    regression: LinearRegressionModel | None

    @classmethod
    def fit(cls, examples: DataFrame) -> "ClearanceModel":
        """Fit the model on the output of :func:`prepare_clearance_examples`."""
        if examples.isEmpty():
            return cls(None)
        train = _with_features(examples).select(
            "features", log("duration_min").alias("label")
        )
        return cls(
            LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(train)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_min``, clipped to between one second and one day and rounded to the nearest second."""
        if self.regression is None:
            return df.withColumn("predicted_min", lit(DEFAULT_MINUTES))
        clipped = greatest(
            least("prediction", lit(math.log(MAX_MINUTES))), lit(math.log(_ONE_SECOND))
        )
        minutes = rint(exp(clipped) * 60) / 60
        return self.regression.transform(_with_features(df)).select(
            *df.columns, minutes.alias("predicted_min")
        )
