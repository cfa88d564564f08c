"""A linear softmax over averaged subword embeddings (Joulin et al., EACL 2017; Bojanowski et al., TACL 2017).

A word's subwords are the word itself and its character n-grams of length 3 to 6, including a boundary
marker at each end. A misspelling unseen in training still shares most subwords with the correct word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.arrays import (
    sizes_to_bounds,
    group_sums,
    bounds_to_group_ids,
    chunk_slices,
    run_bounds,
    softmax,
)
from milepost.llm.batches import text_chunk_slices
from milepost.llm.text import (
    PUNCTUATION,
    TextBatch,
    to_code_points,
    iter_ngram_hashes,
    to_python_strings,
)

_SHORTEST_GRAM, _LONGEST_GRAM = 3, 6
_BUCKET_BITS = 20
_N_BUCKETS = 1 << _BUCKET_BITS
# Every average is smoothed with this many zero vectors, so that one n-gram cannot dominate a very short text.
_PADDING = 300
# Smaller differences between the classes are attributed to language or topic.
_LEAST_LOG_RATIO = 0.7
# Batch size for words and subwords, so that temporary arrays do not grow with the input.
_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class SubwordBags:
    """Texts as bags of hashed subwords, stored as two mappings: text to words, and word to subwords."""

    word: np.ndarray
    text_bounds: np.ndarray
    bucket: np.ndarray
    word_bounds: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build bags from lowercased words, split on ASCII punctuation and whitespace; nulls have no words."""
        words, text_bounds = _tokenize_words(column)
        hashed_chunks = [
            _hash_subwords(words.dictionary[chunk])
            for chunk in text_chunk_slices(words.dictionary)
        ]
        bucket_ids, n_subwords = map(
            np.concatenate,
            zip((np.empty(0, np.int32), np.empty(0, np.int64)), *hashed_chunks),
        )
        word_ids = words.indices.to_numpy()
        return cls(
            word_ids,
            text_bounds,
            bucket_ids,
            sizes_to_bounds(n_subwords),
            _segment_sum(n_subwords, word_ids, text_bounds) + _PADDING,
        )

    def only(self, bucket_mask: np.ndarray) -> Self:
        """Keep only the selected buckets. Dropping zero-vector buckets gives the same averages at far lower cost."""
        n_subwords = _segment_sum(
            bucket_mask.astype(np.int32), self.bucket, self.word_bounds
        )
        has_subwords = n_subwords > 0
        text_bounds = sizes_to_bounds(
            _segment_sum(has_subwords.astype(np.int32), self.word, self.text_bounds)
        )
        word_ids = self.word[has_subwords[self.word]]
        bucket_ids = self.bucket[bucket_mask[self.bucket]]
        return SubwordBags(
            word_ids, text_bounds, bucket_ids, sizes_to_bounds(n_subwords), self.sizes
        )

    def distinct_words(self) -> Self:
        """Deduplicate the words of each text and set ``sizes`` to one, so that ``average`` returns sums."""
        word_ids = np.empty_like(self.word)
        text_bounds = np.zeros_like(self.text_bounds)
        for text_slice, word_slice, bounds in _iter_group_batches(self.text_bounds):
            pairs = np.sort(bounds_to_group_ids(bounds) << 32 | self.word[word_slice])
            pairs = pairs[run_bounds(pairs)[:-1]]
            start = text_bounds[text_slice.start]
            word_ids[start : start + len(pairs)] = pairs.astype(np.int32)
            text_bounds[1:][text_slice] = start + np.searchsorted(
                pairs, np.arange(1, len(bounds)) << 32
            )
        return SubwordBags(
            word_ids[: text_bounds[-1]],
            text_bounds,
            self.bucket,
            self.word_bounds,
            np.ones_like(self.sizes),
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``bucket_values`` over each text's subwords."""
        word_sums = _segment_sum(bucket_values, self.bucket, self.word_bounds)
        return (
            _segment_sum(word_sums.astype(float), self.word, self.text_bounds)
            / self.sizes
        )

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Apply the transpose of ``average``, which backpropagates gradients from texts to buckets."""
        word_sums = _scatter_add(
            text_values / self.sizes,
            self.word,
            self.text_bounds,
            len(self.word_bounds) - 1,
        )
        return _scatter_add(
            word_sums.astype(np.float32), self.bucket, self.word_bounds, _N_BUCKETS
        )


def _iter_group_batches(
    bounds: np.ndarray,
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield batches of consecutive groups as (group slice, member slice, batch-relative bounds)."""
    for group_slice in chunk_slices(np.diff(bounds), _AT_ONCE):
        batch_bounds = bounds[group_slice.start : group_slice.stop + 1]
        yield group_slice, slice(
            batch_bounds[0], batch_bounds[-1]
        ), batch_bounds - batch_bounds[0]


def _segment_sum(
    key_values: np.ndarray, keys: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sum ``key_values[keys]`` within each group delimited by ``bounds``."""
    sums = np.empty(len(bounds) - 1, key_values.dtype)
    for group_slice, member_slice, batch_bounds in _iter_group_batches(bounds):
        sums[group_slice] = group_sums(key_values[keys[member_slice]], batch_bounds)
    return sums


def _scatter_add(
    group_values: np.ndarray, keys: np.ndarray, bounds: np.ndarray, n_keys: int
) -> np.ndarray:
    """Add each group's value to the total of each of its keys; the transpose of ``_segment_sum``."""
    sums = np.zeros(n_keys, group_values.dtype)
    for group_slice, member_slice, batch_bounds in _iter_group_batches(bounds):
        np.add.at(
            sums,
            keys[member_slice],
            np.repeat(group_values[group_slice], np.diff(batch_bounds)),
        )
    return sums


def _tokenize_words(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words, dictionary-encoded in order of first occurrence, and each text's word offsets."""
    chunks = []
    for chunk_slice in text_chunk_slices(column):
        texts = TextBatch.of(column[chunk_slice])
        cleaned_bytes = texts.data.tobytes().translate(
            bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))
        )
        cleaned_texts = (
            TextBatch(np.frombuffer(cleaned_bytes, np.uint8), texts.bounds)
            .to_arrow()
            .view("utf8")
        )
        chunks.append(pc.ascii_split_whitespace(cleaned_texts))
    word_lists = pa.chunked_array(chunks, pa.list_(pa.utf8()))
    words = pc.list_flatten(word_lists).dictionary_encode()
    return words.combine_chunks(), sizes_to_bounds(
        pc.list_value_length(word_lists).to_numpy()
    )


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of all subwords, in word order, and the subword count of each word."""
    marked_words = [word and f"<{word.lower()}>" for word in to_python_strings(words)]
    bounds = sizes_to_bounds([len(word) for word in marked_words])
    remaining_chars = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(bounds[-1])
    # One row per character; one column per n-gram length plus one for the whole word. Zero means no subword.
    hashes = np.zeros(
        (len(remaining_chars), _LONGEST_GRAM - _SHORTEST_GRAM + 2), np.uint32
    )
    hashes_by_length = islice(
        iter_ngram_hashes(to_code_points("".join(marked_words)), _LONGEST_GRAM),
        _SHORTEST_GRAM - 1,
        None,
    )
    for column, ngram_hashes in enumerate(hashes_by_length):
        hashes[: len(ngram_hashes), column] = ngram_hashes * (
            remaining_chars[: len(ngram_hashes)] >= _SHORTEST_GRAM + column
        )
    word_starts = np.unique(bounds)[:-1]
    hashes[word_starts, -1] = np.add.reduceat(
        hashes[:, 0] ^ hashes[:, 0] >> 15, word_starts
    )
    return (hashes[hashes > 0] >> 32 - _BUCKET_BITS).view(np.int32), group_sums(
        (hashes > 0).sum(axis=1), bounds
    )


@dataclass(frozen=True)
class BagClassifier:
    """A binary classifier. ``embeddings`` has one row per entry of ``buckets``; other buckets have zero vectors."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, bags: SubwordBags) -> np.ndarray:
        """Return the softmax probability of class 1 for each text.

        The output layer is linear, so it is applied to the embeddings first and only a scalar is averaged.
        """
        logit_diffs = np.zeros(_N_BUCKETS, np.float32)
        logit_diffs[self.buckets] = self.embeddings @ (
            self.output[:, 1] - self.output[:, 0]
        )
        return softmax(np.outer(bags.average(logit_diffs), [0, 1]) + self.bias)[:, 1]


@dataclass(frozen=True)
class BagTrainer:
    """Jointly fits the embeddings and output layer with full-batch Adam and balanced class weights.

    Few subwords are informative, and rare ones encourage overfitting. Each embedding's learning rate thus
    scales with the evidence that its subword favours one class; it stays zero if that is not significant.
    """

    dimensions: int = 16
    steps: int = 150
    rate: float = 15.0
    output_rate: float = 0.002
    bias_rate: float = 0.03
    deviations: float = 2.5

    def fit(self, bags: SubwordBags, labels: np.ndarray) -> BagClassifier:
        """Fit a classifier to 0/1 labels. It predicts class 0 unless a subword gives evidence for class 1."""
        evidence = self._evidence(bags.distinct_words(), labels)
        buckets = np.flatnonzero(evidence)
        bags = bags.only(evidence > 0)
        class_signs = np.array([-1, 1])
        sample_weights = len(labels) / 2 / np.bincount(labels)[labels]
        output_weights = np.random.default_rng(0).standard_normal((self.dimensions, 2))
        output_weights /= np.linalg.norm(output_weights @ class_signs)
        model = BagClassifier(
            buckets,
            np.zeros((len(buckets), self.dimensions)),
            output_weights,
            -1.5 * class_signs,
        )

        learning_rates = (
            self.rate * evidence[buckets, None],
            self.output_rate,
            self.bias_rate,
        )
        optimisers = list(
            map(_Adam, (model.embeddings, model.output, model.bias), learning_rates)
        )
        for _ in range(self.steps if len(buckets) else 0):
            errors = sample_weights * (model.probabilities(bags) - labels)
            bucket_grads = bags.spread(errors)[buckets]
            gradients = (
                np.outer(bucket_grads, output_weights @ class_signs),
                np.outer(bucket_grads @ model.embeddings, class_signs),
                errors.sum() * class_signs,
            )
            for optimiser, gradient in zip(optimisers, gradients):
                optimiser.descend(gradient)
        return model

    def _evidence(self, bags: SubwordBags, labels: np.ndarray) -> np.ndarray:
        """Score each bucket by how far the log ratio of its class frequencies exceeds the significance threshold."""
        counts = [bags.spread(labels == label) for label in (0, 1)]
        totals = [count.sum(dtype=float) for count in counts]
        if not all(totals):
            return np.zeros(_N_BUCKETS)
        smoothed_neg, smoothed_pos = (
            count + np.float32(2 * total / sum(totals))
            for count, total in zip(counts, totals)
        )
        log_ratio = np.abs(
            np.log(smoothed_pos / smoothed_neg * (totals[0] / totals[1]))
        )
        std_error = sum(totals) / np.sqrt(
            (smoothed_neg + smoothed_pos) * totals[0] * totals[1]
        )
        return np.maximum(log_ratio - self.deviations * std_error - _LEAST_LOG_RATIO, 0)


class _Adam:
    """Adam optimiser that updates an array in place (Kingma and Ba, 2015)."""

    def __init__(self, values: np.ndarray, learning_rate: float | np.ndarray):
        self._values, self._rate = values, learning_rate
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def descend(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        scale = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-12
        self._values -= self._rate * self._mean / (1 - 0.9**self._steps) / scale
