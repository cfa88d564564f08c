"""Encode location columns and weather measures as the classifier's eight scaled features."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from milepost.functions.predicates import all_not_null
from milepost.ml.examples import FEATURES, has_all_features
from milepost.ml.layout import stable
from milepost.operators.moments import compute_centred_sums
from milepost.operators.ordering import with_row_number
from milepost.schemas import MEASURES, PLACE_COLUMNS
from milepost.sources.workspace import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ENTRY = 64

_INDEX_COLUMNS = tuple(f"_{name}_idx" for name in PLACE_COLUMNS)


def index_categories(examples: DataFrame) -> DataFrame:
    """Index each location feature's values from 0 by descending frequency, breaking ties alphabetically.

    This matches ``StringIndexer``'s order, but the index stays a distributed table: city names are free
    text, so their cardinality is unbounded.
    """
    counts = (
        examples.unpivot("n_rows", list(PLACE_COLUMNS), "feature", "category")
        .groupBy("feature", "category")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    ranked = with_row_number(counts, [desc("n_rows"), "category"], within=["feature"])
    return ranked.selectExpr(
        "feature", "category", "int(row_no - 1) AS category_idx", "n_rows"
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """A fitted encoder holding the category index, its size per feature, and the standard deviations."""

    categories: DataFrame
    index_bytes: dict[str, int]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, examples: DataFrame) -> "FeatureEncoder":
        """Fit the category indexes and sample standard deviations on the given examples only."""
        sizes = Observation()
        categories = materialize(
            index_categories(examples).observe(
                sizes, *map(_estimate_index_bytes, PLACE_COLUMNS)
            )
        )
        return cls(categories, dict(sizes.get), _compute_stddevs(examples, categories))

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add ``features``, which is null for rows with a missing value or unseen category. Supports streaming.

        Each feature is divided by its standard deviation, without centring. Zero-variance features are set to 0.
        """
        features = when(
            all_not_null(*_INDEX_COLUMNS) & has_all_features(), self._scaled()
        )
        return self._with_indexes(rows, "left").select(
            *rows.columns, features.alias("features")
        )

    def encode_known(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`encode`, but drop rows that cannot be encoded."""
        indexed = self._with_indexes(rows.filter(has_all_features()), "inner")
        return indexed.select(*rows.columns, self._scaled().alias("features"))

    def _with_indexes(self, rows: DataFrame, how: str) -> DataFrame:
        """Join the category indexes, broadcasting small ones and relying on AQE skew handling for the rest."""
        for name, index_col in zip(PLACE_COLUMNS, _INDEX_COLUMNS):
            entries = self.categories.filter(col("feature") == name)
            index = entries.select("category", "category_idx").toDF(name, index_col)
            rows = rows.join(
                (
                    broadcast(index)
                    if self.index_bytes[name] <= MAX_BROADCAST_BYTES
                    else index
                ),
                name,
                how,
            )
        return rows

    def _scaled(self) -> Column:
        column_stddevs = zip((*_INDEX_COLUMNS, *MEASURES), self.deviations)
        return array(
            *(
                col(name) / stddev if stddev else lit(0.0)
                for name, stddev in column_stddevs
            )
        )


def _estimate_index_bytes(name: str) -> Column:
    entry_bytes = when(
        col("feature") == name, octet_length("category") + _BYTES_PER_ENTRY
    )
    return zeroifnull(F.sum(entry_bytes)).alias(name)


def _compute_stddevs(examples: DataFrame, categories: DataFrame) -> tuple[float, ...]:
    """Compute each feature's standard deviation (0 if undefined), using category counts for indexed features."""
    values = examples.unpivot("n_rows", list(MEASURES), "feature", "x").unionByName(
        categories.selectExpr("n_rows", "feature", "double(category_idx) AS x")
    )
    points = values.selectExpr(
        "feature", "n_rows AS weight", "x", "0D AS y", "0D AS x_variance"
    )
    variances = (
        compute_centred_sums(points, ["feature"])
        .filter("n > 1")
        .selectExpr("feature", "xx / (n - 1)")
        .collect()
    )
    stddevs = {
        name: stable(math.sqrt(variance))
        for name, variance in variances
        if math.isfinite(variance)
    }
    return tuple(stddevs.get(name, 0.0) for name in FEATURES)
