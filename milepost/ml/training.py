"""Train and evaluate the severity classifier on an 80/20 train/test split of the accidents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from milepost.ml.evaluation import outcome_counts, weighted_f1
from milepost.ml.examples import SEED, assign_split, materialize_examples
from milepost.ml.model import SeverityModel, TrainingSet
from milepost.operators.totals import replicate_rows
from milepost.schemas import PLACE_COLUMNS
from milepost.silver.refine import Silver
from milepost.sources.workspace import materialize

SAMPLE_SIZE = 10


@dataclass(frozen=True)
class TrainingRun:
    """A trained model with its train and test set sizes and holdout F1.

    ``examples`` holds both train and test examples, each with its ``split`` and, if scored, its ``prediction``.
    """

    model: SeverityModel
    examples: DataFrame
    n_train: int
    n_test: int
    f1: float | None

    def sample(self, size: int = SAMPLE_SIZE) -> DataFrame:
        """Return a deterministic sample of predictions for inspection."""
        columns = ("city", "temperature_f_", "humidity_pct_", "severity", "prediction")
        return (
            self.examples.filter(isnotnull("prediction"))
            .orderBy("id", *columns)
            .limit(size)
            .select(*columns)
        )

    def rows_with_outcome(self) -> DataFrame:
        """Return every labelled row with its ``split``, its ``prediction`` if it was scored, and the run's ``f1``."""
        columns = (
            "id",
            *PLACE_COLUMNS,
            "temperature_f_",
            "humidity_pct_",
            "severity",
            "split",
            "prediction",
        )
        return replicate_rows(self.examples).select(
            *columns, lit(self.f1).cast("double").alias("f1")
        )


def train_on_all(silver: Silver) -> SeverityModel:
    """Fit the classifier on every labelled row, for use on new reports."""
    return TrainingSet.of(materialize_examples(silver)).fit()


def train_and_evaluate(silver: Silver, seed: int = SEED) -> TrainingRun:
    """Split the labelled rows by id, fit the encoder and classifier on the training set, and score the test set."""
    examples = materialize_examples(silver).withColumn("split", assign_split(seed))
    train = examples.filter("split = 'train'")
    test = examples.filter("split = 'test'")
    train_set = TrainingSet.of(train)
    model = train_set.fit(seed=seed)
    predictions = materialize(model.predict(test))
    outcomes = outcome_counts(predictions)
    return TrainingRun(
        model,
        examples=train.unionByName(predictions, allowMissingColumns=True),
        n_train=train_set.n_rows,
        n_test=sum(outcomes.values()),
        f1=weighted_f1(outcomes),
    )


def print_summary(silver: Silver, run: TrainingRun) -> None:
    """Print the table and split row counts, the weighted F1 and sample predictions."""
    print(
        f"Silver rows: {silver.accidents.count()} accidents, {silver.weather.count()} weather"
    )
    print(f"Labelled rows: {run.n_train} to train on, {run.n_test} held out")
    print(
        "Weighted F1: "
        + ("nothing could be scored" if run.f1 is None else f"{run.f1:.4f}")
    )
    run.sample().show(SAMPLE_SIZE, truncate=False)
