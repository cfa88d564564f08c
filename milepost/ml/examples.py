"""Build and split the severity classifier's labelled data.

A labelled row is an accident-weather pair with a severity and all eight features. "Examples" are
deduplicated labelled rows, with the original row count in ``n_rows``. All training and evaluation
runs on examples, so duplicate reports add no cost.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from milepost.functions.numbers import is_finite
from milepost.functions.predicates import all_of, all_not_null
from milepost.operators.hot_ids import find_hot_ids, join_on_id
from milepost.operators.totals import Side, join_totals, aggregate_pairs
from milepost.schemas import MEASURES, PLACE_COLUMNS
from milepost.silver.refine import Silver
from milepost.sources.workspace import materialize

SEED = 42
TRAIN_FRACTION = 0.8
FEATURES = (*PLACE_COLUMNS, *MEASURES)

_HASH_BUCKETS = 1_000_000


def has_all_features() -> Column:
    """Check that all four location columns are non-null and all four measures are finite. Never returns null."""
    return all_not_null(*FEATURES) & all_of(map(is_finite, MEASURES))


def _filter_complete_rows(silver: Silver) -> Silver:
    return Silver(
        silver.accidents.filter(all_not_null("severity", *PLACE_COLUMNS)),
        silver.weather.filter(all_of(map(is_finite, MEASURES))),
    )


def build_labelled_rows(silver: Silver) -> DataFrame:
    """Return one row per accident-weather pair with ``id``, ``severity`` and the features.

    The weather table grows with the accidents table, so it is only broadcast if Spark finds it small enough.
    """
    accidents, weather = _filter_complete_rows(silver)
    return join_on_id(
        accidents.select("id", "severity", *PLACE_COLUMNS),
        weather.select("id", *MEASURES),
    )


def count_labelled(
    silver: Silver, accident_keys: Sequence[str], weather_keys: Sequence[str] = ()
) -> DataFrame:
    """Count labelled rows (``n_rows``) grouped by the given keys."""
    accidents, weather = _filter_complete_rows(silver)
    return aggregate_pairs(Side(accidents, accident_keys), Side(weather, weather_keys))


def count_labelled_per_id(
    silver: Silver, accident_keys: Sequence[str] = (), weather_keys: Sequence[str] = ()
) -> DataFrame:
    """Count labelled rows (``n_rows``) grouped by id and the given keys, aggregating before the join."""
    accidents, weather = _filter_complete_rows(silver)
    hot_ids = find_hot_ids(silver.accidents, silver.weather)
    return join_totals(
        Side(accidents, accident_keys).id_totals(),
        Side(weather, weather_keys).id_totals(),
        hot_ids,
    )


def build_examples(silver: Silver) -> DataFrame:
    """Build the deduplicated examples, including ``id`` and ``event_date``."""
    return count_labelled_per_id(
        silver, ["event_date", "severity", *PLACE_COLUMNS], MEASURES
    )


def materialize_examples(silver: Silver) -> DataFrame:
    """Build and materialize the examples for reuse across the passes of a training run."""
    return materialize(build_examples(silver))


def assign_split(seed: int = SEED, train_fraction: float = TRAIN_FRACTION) -> Column:
    """Assign each row to ``train`` or ``test`` by hashing its id.

    Unlike ``randomSplit`` this does not depend on row order or partitioning, and it never puts two
    reports of the same accident in different splits.
    """
    return when(
        _id_hash_bucket(seed, _HASH_BUCKETS) < train_fraction * _HASH_BUCKETS, "train"
    ).otherwise("test")


def assign_fold(n_folds: int, seed: int = SEED) -> Column:
    """Assign each row a 1-based cross-validation fold by hashing its id."""
    return _id_hash_bucket(seed, n_folds) + 1


def _id_hash_bucket(seed: int, n_buckets: int) -> Column:
    return pmod(xxhash64(lit(seed), "id"), lit(n_buckets))


def split_by_date(
    examples: DataFrame, first_test_day: date
) -> tuple[DataFrame, DataFrame]:
    """Split examples into those before ``first_test_day`` and those on or after it, dropping null dates."""
    event_date = col("event_date")
    return examples.filter(event_date < first_test_day), examples.filter(
        event_date >= first_test_day
    )
