"""Explain random forest predictions with per-feature contributions.

Each split on a tree's decision path changes the class probability, and that change is attributed
to the split feature. Averaged over the trees, the contributions sum exactly to the predicted
probability minus the base probability at the roots.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    broadcast,
    col,
    get,
    lit,
    posexplode,
    when,
)

from milepost.functions.numbers import array_argmax
from milepost.ml.examples import FEATURES
from milepost.ml.model import SeverityModel
from milepost.ml.trees import Trees
from milepost.operators.placement import repartition_small_input
from milepost.schemas import MEASURES, PLACE_COLUMNS
from milepost.sources.tables import create_local_df


def explain(model: SeverityModel, examples: DataFrame) -> DataFrame:
    """Return each scorable example with its prediction and per-feature contributions.

    ``probability`` equals ``base_probability`` plus the eight ``<feature>_contribution`` columns.
    ``place_contribution`` and ``weather_contribution`` sum them by feature group, and ``top_feature``
    is the feature with the largest absolute contribution.
    """
    explained = _with_contributions(model, examples)
    contributions = {name: col("credits")[index] for index, name in enumerate(FEATURES)}
    base_probability = col("credits")[len(FEATURES)]
    top_feature_idx = array_argmax(array(*map(F.abs, contributions.values())))
    return explained.select(
        *examples.columns,
        model.severity_of(col("class_no")).alias("prediction"),
        col("probability"),
        base_probability.alias("base_probability"),
        *(
            value.alias(f"{name.rstrip('_')}_contribution")
            for name, value in contributions.items()
        ),
        sum(contributions[name] for name in PLACE_COLUMNS).alias("place_contribution"),
        sum(contributions[name] for name in MEASURES).alias("weather_contribution"),
        get(lit(list(FEATURES)), top_feature_idx).alias("top_feature"),
    )


def _with_contributions(model: SeverityModel, examples: DataFrame) -> DataFrame:
    """Sum the contributions of each example's predicted leaves, aggregating before any shuffle."""
    encoded = model.encoder.encode_known(repartition_small_input(examples))
    if model.forest is None:
        return encoded.selectExpr(
            "*",
            "0 AS class_no",
            "0D AS probability",
            "CAST(NULL AS array<double>) AS credits",
        )
    n_trees = model.forest.getNumTrees
    probabilities = vector_to_array(col("votes"))
    forest = model.forest.copy().setLeafCol("leaves")
    leaves = (
        forest.transform(encoded.withColumn("vector", array_to_vector(col("features"))))
        .withColumns(
            {
                "class_no": array_argmax(probabilities),
                "probability": array_max(probabilities),
            }
        )
        .select(
            "*",
            posexplode(vector_to_array(col("leaves")).cast("array<int>")).alias(
                "tree", "leaf"
            ),
        )
    )
    sums = (avg(col("credits")[index]) * n_trees for index in range(len(FEATURES) + 1))
    return (
        leaves.join(
            broadcast(_build_leaf_contributions(examples.sparkSession, model)),
            ["tree", "leaf", "class_no"],
        )
        .groupBy(*examples.drop("n_rows").columns, "class_no", "probability")
        .agg(
            F.sum(when(col("tree") == 0, col("n_rows"))).alias("n_rows"),
            array(*sums).alias("credits"),
        )
    )


def _build_leaf_contributions(spark: SparkSession, model: SeverityModel) -> DataFrame:
    """Build a contribution lookup table with one row per leaf and class, bounded by the forest's size."""
    trees = Trees.of(spark, model.forest)
    # Trees with an empty bootstrap sample do not vote, so exclude them from the average.
    contributions = _accumulate_contributions(trees) / max(
        1, trees.shares[trees.roots].any(axis=1).sum()
    )
    rows = [
        (tree, leaf, class_idx, class_contributions)
        for tree, nodes in enumerate(trees.leaves())
        for leaf, node in enumerate(nodes)
        for class_idx, class_contributions in enumerate(contributions[node].tolist())
    ]
    return create_local_df(
        spark, rows, "tree int, leaf int, class_no int, credits array<double>"
    )


def _accumulate_contributions(trees: Trees) -> np.ndarray:
    """Sum path contributions per node, class and feature. An extra last entry holds the root probability."""
    contributions = np.zeros((*trees.shares.shape, len(FEATURES) + 1))
    contributions[trees.roots, :, -1] = trees.shares[trees.roots]
    for parents in trees.splits_by_depth():
        for children in trees.children[parents].T:
            contributions[children] = contributions[parents]
            contributions[children, :, trees.feature[parents]] += (
                trees.shares[children] - trees.shares[parents]
            )
    return contributions
