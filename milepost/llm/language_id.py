"""Identify languages with a calibrated linear model over TF-IDF weighted character n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from milepost.llm.arrays import group_sums, run_bounds, softmax
from milepost.llm.batches import text_chunk_slices
from milepost.llm.frames import annotate, aggregate_counters
from milepost.llm.ftrl import Ftrl, SparseRows, fit_temperature
from milepost.llm.sampling import sample_training_data
from milepost.llm.text import to_code_points, iter_ngram_hashes, to_python_strings
from milepost.operators.placement import repartition_small_input

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_N_FEATURES = 1 << _FEATURE_BITS
_BATCH_ROWS = 16
# Every Nth batch is held out for probability calibration.
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class LanguageModel:
    """A linear language classifier. ``weights`` has one row per hashed n-gram and one column per language."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        probabilities = softmax(
            _tf_idf(texts, self.idf).times(self.weights).astype(float)
            / self.temperature
        )
        has_letter = pc.match_substring_regex(texts.fill_null(""), r"\pL").to_numpy(
            zero_copy_only=False
        )
        language = np.where(
            has_letter,
            np.array(self.languages, object)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        return language, np.where(
            language == UNDETERMINED, 0.0, probabilities.max(axis=1)
        )


def train_language_model(
    docs: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 1 << 24,
    learner: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows where either is null.

    Document frequencies are computed over all labelled rows. The weights are fitted on a stratified sample
    of whole texts, capped at ``max_rows`` and ``max_bytes``, with an equal quota per language. If there are
    no training rows, the model always predicts ``und``.
    """
    labelled = docs.select("text", col("lang").alias("label")).dropna()
    idf = _inverse_document_frequencies(labelled)
    sample = sample_training_data(labelled, max_rows, max_bytes)
    languages, class_ids = np.unique(sample["label"].to_numpy(), return_inverse=True)

    train_batches, holdout_batches = [], []
    for batch_no, start in enumerate(range(0, len(sample), _BATCH_ROWS), 1):
        batch = (
            _tf_idf(sample["text"][start : start + _BATCH_ROWS], idf),
            class_ids[start : start + _BATCH_ROWS],
        )
        (train_batches if batch_no % _CALIBRATION_STRIDE else holdout_batches).append(
            batch
        )
    weights = learner.fit(train_batches, _N_FEATURES, max(len(languages), 1))
    temperature = 1.0
    if holdout_batches:
        logits = np.concatenate(
            [features.times(weights) for features, _ in holdout_batches]
        )
        temperature = fit_temperature(
            logits, np.concatenate([labels for _, labels in holdout_batches])
        )
    return LanguageModel(
        languages.tolist() or [UNDETERMINED], idf, weights, temperature
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using only each row's full text and no shuffle.

    Text that is null or has no letters gets ``und`` with score 0. Ties go to the language that sorts
    first. Rows are scored independently, including duplicates. Empty input produces empty output.
    """
    return annotate(docs, model.predict, "lang_pred string, score double")


def _count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed n-grams of one to three lower-cased characters per text. Supports up to 16,384 texts."""
    padded = [f" {text.lower()} " for text in to_python_strings(texts)]
    row_bits = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << _FEATURE_BITS,
        [len(text) for text in padded],
    )
    keys = []
    for hashes in iter_ngram_hashes(to_code_points("".join(padded)), _MAX_NGRAM_LENGTH):
        start_row = row_bits[: len(hashes)]
        end_row = row_bits[len(row_bits) - len(hashes) :]
        keys.append((start_row | hashes >> 32 - _FEATURE_BITS)[start_row == end_row])
    keys = np.concatenate(keys)
    keys.sort()
    runs = run_bounds(keys)
    keys = keys[runs[:-1]]
    bounds = np.searchsorted(
        keys >> _FEATURE_BITS, np.arange(len(padded) + 1, dtype=np.uint32)
    )
    return SparseRows(keys & _N_FEATURES - 1, np.diff(runs).astype(np.float32), bounds)


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    counts = _count_ngrams(texts)
    weights = (1 + np.log(counts.value)) * idf[counts.feature]
    weights /= np.repeat(
        np.sqrt(group_sums(weights**2, counts.bounds)), np.diff(counts.bounds)
    )
    return SparseRows(counts.feature, weights, counts.bounds)


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each n-gram. An extra counter after the n-grams holds the document count."""

    def extract_feature_ids(texts: pa.Array) -> np.ndarray:
        return np.append(
            _count_ngrams(texts).feature, np.full(len(texts), _N_FEATURES, np.uint32)
        )

    frequencies = aggregate_counters(
        repartition_small_input(docs.select("text")),
        extract_feature_ids,
        _N_FEATURES + 1,
    )
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )
