"""ML jobs over the tables in a data directory. Models and outputs are written to new paths in the workspace."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from milepost.ml import training
from milepost.ml.clearance import ClearanceModel, prepare_clearance_examples
from milepost.ml.drift import compute_stability_index
from milepost.ml.examples import (
    count_labelled,
    count_labelled_per_id,
    build_labelled_rows,
    split_by_date,
    assign_split,
    materialize_examples,
)
from milepost.ml.explanations import explain
from milepost.ml.features import FeatureEncoder, index_categories
from milepost.ml.forecast import holdout_forecast
from milepost.ml.promotion import ModelVersions, promote_if_better
from milepost.ml.regimes import WeatherRegimes, filter_complete_readings
from milepost.ml.scoring import score_reports
from milepost.operators.totals import replicate_rows
from milepost.schemas import PLACE_COLUMNS, SEVERITY_LEVELS
from milepost.silver.refine import Silver
from milepost.sources.tables import read_table, store
from milepost.sources.workspace import materialize, new_output_path

# Default cutoff for time-based splits: accidents before this date are used for training.
FIRST_TEST_DAY = date(2023, 1, 1)


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize_examples(Silver.from_folder(spark, data_dir))


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accident-weather pairs that have a severity and all eight features."""
    return build_labelled_rows(Silver.from_folder(spark, data_dir))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each city, state, country and time zone by descending frequency."""
    return index_categories(
        count_labelled(Silver.from_folder(spark, data_dir), PLACE_COLUMNS)
    )


def scaled_feature_vectors(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Encode labelled rows as scaled feature vectors, fitting the encoder on rows before ``first_test_day``."""
    examples = _load_examples(spark, data_dir)
    train, _ = split_by_date(examples, first_test_day)
    is_train = coalesce(col("event_date") < first_test_day, lit(False))
    encoded = FeatureEncoder.fit(train).encode_known(replicate_rows(examples))
    return encoded.select("id", "severity", is_train.alias("is_fitting"), "features")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled accident to the train or test set using an 80/20 split."""
    return count_labelled_per_id(Silver.from_folder(spark, data_dir)).withColumn(
        "split", assign_split()
    )


def severity_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier, print an evaluation summary, and return every labelled row with its outcome."""
    silver = Silver.from_folder(spark, data_dir)
    run = training.train_and_evaluate(silver)
    training.print_summary(silver, run)
    return run.rows_with_outcome()


def severity_model_promotion(
    spark: SparkSession, data_dir: str, first_held_out_day: date = date(2023, 12, 1)
) -> DataFrame:
    """Retrain the classifier with new Bronze data and promote it only if it outperforms the live model."""
    registry = ModelVersions(spark, new_output_path(spark, "severity_models"))
    silver = Silver.from_folder(spark, data_dir)
    bronze_df = read_table(spark, data_dir, "bronze_accidents")
    return promote_if_better(registry, silver, bronze_df, first_held_out_day)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each ingestion month's drift from the stored weather, to inform retraining decisions."""
    weather, bronze_df = (
        read_table(spark, data_dir, name)
        for name in ("silver_weather", "bronze_accidents")
    )
    return compute_stability_index(weather, bronze_df)


def clearance_time_model(
    spark: SparkSession, data_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Train on accidents before ``first_test_day`` and return predicted and actual clearance minutes for the rest."""
    examples = materialize(
        prepare_clearance_examples(read_table(spark, data_dir, "silver_accidents"))
    )
    is_train = col("started_at").cast("date") < first_test_day
    predictions = ClearanceModel.fit(examples.filter(is_train)).predict(
        examples.filter(~is_train)
    )
    return predictions.select("id", "severity", "duration_min", "predicted_min")


def state_daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the last four weeks, returning forecast and actual daily counts per state."""
    return holdout_forecast(read_table(spark, data_dir, "silver_accidents"))


def weather_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit six weather regimes, save their centroids, and assign each complete reading to a regime."""
    readings = filter_complete_readings(read_table(spark, data_dir, "silver_weather"))
    regimes = WeatherRegimes.fit(readings)
    regimes.centre_table(spark).write.parquet(new_output_path(spark, "weather_regimes"))
    return regimes.assign(readings)
