"""Version the classifier and promote a retrained model only if it outperforms the live one."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from milepost.ml.evaluation import outcome_counts, outcomes_of_guessing, weighted_f1
from milepost.ml.examples import build_examples, materialize_examples
from milepost.ml.model import SeverityModel, TrainingSet
from milepost.operators.concurrency import in_parallel
from milepost.operators.joins import join_lookup
from milepost.silver.refine import Silver
from milepost.sources.journal import Journal
from milepost.sources.tables import create_local_df
from milepost.sources.workspace import materialize, make_unique_name


class ModelVersions:
    """Stores immutable model versions, with a journal of the live version and evaluation scores.

    Promotion is a single atomic journal entry, so an interruption leaves either the old or the new model live.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._journal = Journal(spark, f"{path}/_live")

    def add(self, model: SeverityModel) -> str:
        """Save the model as a new version and return its name."""
        version = make_unique_name("severity")
        model.save(f"{self._path}/{version}")
        return version

    def load(self, version: str) -> SeverityModel:
        """Load a saved model version."""
        return SeverityModel.load(self._spark, f"{self._path}/{version}")

    def live(self) -> str | None:
        """Return the version that scoring jobs should load, or None if none has been promoted."""
        return (self._journal.last() or {}).get("live")

    def make_live(
        self, version: str, f1_by_version: Mapping[str, float | None] | None = None
    ) -> None:
        """Promote ``version`` and record the F1 scores behind the decision."""
        self._journal.append({"live": version, "f1": dict(f1_by_version or {})})


def promote_if_better(
    registry: ModelVersions,
    silver: Silver,
    bronze_df: DataFrame,
    first_held_out_day: date,
) -> DataFrame:
    """Train a candidate on Silver plus new Bronze data, and promote it if it outperforms the live model.

    The live model is assumed to have been trained on Silver; if there is none, one is trained and promoted
    first. Both models are reloaded from the registry and evaluated on the same holdout set: accident-weather
    pairs for accidents that neither has seen, first ingested on or after ``first_held_out_day``, at locations
    known to the live model. A tie keeps the live model.
    """

    def parallel_map_values(func: Callable, inputs: dict) -> dict:
        return dict(
            zip(inputs, in_parallel(bronze_df.sparkSession, func, inputs.values()))
        )

    existing, incoming = materialize_examples(silver), build_examples(
        Silver.from_bronze(bronze_df)
    )
    before_cutoff = bronze_df.filter(col("situation_date") < first_held_out_day)
    seen_ids = (
        existing.select("id")
        .union(before_cutoff.select("id"))
        .distinct()
        .withColumn("is_seen", lit(True))
    )
    incoming = materialize(join_lookup(incoming, seen_ids, "id", "left"))
    holdout, new_train = (
        incoming.filter(condition).drop("is_seen")
        for condition in ("is_seen IS NULL", "is_seen")
    )

    train_sets = parallel_map_values(
        TrainingSet.of,
        {"current": existing, "candidate": existing.unionByName(new_train)},
    )
    # Train the forests sequentially, since each caches a count per example and tree.
    if registry.live() is None:
        registry.make_live(registry.add(train_sets["current"].fit()))
    versions = {
        "current": registry.live(),
        "candidate": registry.add(train_sets["candidate"].fit()),
    }
    models = parallel_map_values(registry.load, versions)

    eval_df = models["current"].encoder.encode_known(holdout).select(*holdout.columns)
    outcomes = parallel_map_values(
        lambda model: outcome_counts(model.predict(eval_df)), models
    )
    f1 = {name: weighted_f1(counts) for name, counts in outcomes.items()}
    winner = "candidate" if (f1["candidate"] or 0) > (f1["current"] or 0) else "current"
    registry.make_live(
        versions[winner], {versions[name]: f1[name] for name in versions}
    )

    def build_summary_row(name: str) -> tuple:
        baseline = outcomes_of_guessing(
            train_sets[name].commonest_severity, outcomes[name]
        )
        return (
            name,
            train_sets[name].n_rows,
            baseline.total(),
            weighted_f1(baseline),
            f1[name],
            name == winner,
        )

    return create_local_df(
        bronze_df.sparkSession,
        map(build_summary_row, versions),
        "model string, n_train long, n_scored long, baseline_f1 double, f1 double, is_live boolean",
    )
