"""Score documents for toxicity with a bag-of-subwords classifier."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from milepost.llm.frames import annotate
from milepost.llm.sampling import sample_training_data
from milepost.llm.subword_bags import BagClassifier, SubwordBags, BagTrainer
from milepost.operators.joins import union_all

TOXICITY_THRESHOLD = 0.5


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 1 << 24,
    trainer: BagTrainer = BagTrainer(),
) -> BagClassifier:
    """Train a classifier to predict ``labels.toxic`` (0 or 1, keyed by ``doc_id``) from document text.

    The model is fitted on a sample of untruncated texts, capped at ``max_rows`` and ``max_bytes``, with half
    of each budget per class. Labels that are null, have no id or match no document are ignored. If there are
    no labels, the model gives every text the same low score.
    """
    shuffled = labels.select("doc_id", col("toxic").cast("int").alias("label")).orderBy(
        xxhash64("doc_id")
    )
    # Sample the labels before the join so they are small enough to broadcast, which avoids shuffling the text.
    label_sample = union_all(
        shuffled.dropna().filter(col("label") == label).limit(max_rows // 2)
        for label in (0, 1)
    )
    sample = sample_training_data(
        docs.select("doc_id", "text").join(broadcast(label_sample), "doc_id"),
        max_rows,
        max_bytes,
    )
    bags = SubwordBags.of(sample["text"])
    targets = sample["label"].to_numpy()
    # Arrow pools freed memory. Release it so it does not use up driver memory during the fit and later jobs.
    del sample
    pa.default_memory_pool().release_unused()
    return trainer.fit(bags, targets)


def score_toxicity(docs: DataFrame, model: BagClassifier) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, based only on the document's full text.

    Scores at or above ``TOXICITY_THRESHOLD`` indicate likely toxic text. Null text is scored as empty text.
    Rows are scored independently, including duplicates, with no shuffle. Empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> tuple[np.ndarray]:
        return (model.probabilities(SubwordBags.of(texts)),)

    return annotate(docs, score_batch, "toxicity double", portion_bytes=1 << 22)
