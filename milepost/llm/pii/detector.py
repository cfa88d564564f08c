"""Train a PII detector and use it to redact a corpus."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from milepost.llm.arrays import sigmoid
from milepost.llm.frames import annotate
from milepost.llm.pii.boosting import BoostedTrees, fit_sigmoid
from milepost.llm.pii.candidates import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_validated_spans,
    find_candidate_lines,
    find_candidate_spans,
)
from milepost.llm.pii.examples import generate_synthetic_examples
from milepost.llm.pii.features import extract_features
from milepost.llm.text import to_python_strings

_PII_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, probability: double, is_certain: boolean>>"
# Every Nth example is held out for calibration.
_CALIBRATION_STRIDE = 3
_SPAN_BATCH_SIZE = 1024


@dataclass(frozen=True)
class PiiDetector:
    """Boosted-tree PII classifier with sigmoid calibration and a probability threshold for each PII kind."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: dict[str, float]

    def find(self, text: str) -> list[tuple[str, int, int, float, bool]]:
        """Return all validated spans, plus accepted candidates that overlap no validated or higher-scoring span."""
        lines = find_candidate_lines(text)
        is_covered = np.zeros(len(text), bool)
        detections = [(*span, 1.0, True) for span in find_validated_spans(text, lines)]
        for _, start, end, *_ in detections:
            is_covered[start:end] = True
        candidates = (
            span
            for span in find_candidate_spans(text, lines)
            if not is_covered[span.start : span.end].any()
        )
        for probability, span in sorted(self._accepted(text, candidates), reverse=True):
            if not is_covered[span.start : span.end].any():
                is_covered[span.start : span.end] = True
                detections.append((*span, probability, False))
        return sorted(detections, key=lambda span: (KINDS.index(span[0]), span[1]))

    def _accepted(
        self, text: str, candidates: Iterator[Span]
    ) -> Iterator[tuple[float, Span]]:
        while spans := list(islice(candidates, _SPAN_BATCH_SIZE)):
            margins = self.trees.margins(
                np.array([extract_features(text, span) for span in spans], float)
            )
            for probability, span in zip(
                sigmoid(np.polyval(self.calibration, margins)).tolist(), spans
            ):
                if probability >= self.thresholds[span.kind]:
                    yield probability, span


def train_detector(
    examples: Iterable[tuple[str, list[Span]]] | None = None,
    target_precision: float = 0.97,
) -> PiiDetector:
    """Train a candidate span classifier on a bounded set of annotated texts, synthetic by default.

    The threshold for each PII kind is the lowest probability, starting at 0.5, at which the held-out
    candidates reach ``target_precision``.
    """
    features, metadata = [], []
    for index, (text, true_spans) in enumerate(
        generate_synthetic_examples() if examples is None else examples
    ):
        for span in find_candidate_spans(text, find_candidate_lines(text)):
            features.append(extract_features(text, span))
            metadata.append(
                (
                    span in true_spans,
                    span.kind,
                    index % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1,
                )
            )
    if all(is_held_out for *_, is_held_out in metadata):
        raise ValueError("the examples hold too little that resembles personal data")
    features, (labels, kinds, held_out) = np.array(features, float), map(
        np.array, zip(*metadata)
    )

    trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
    margins, labels, kinds = (
        trees.margins(features[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    calibration = fit_sigmoid(margins, labels)
    probabilities = sigmoid(np.polyval(calibration, margins))

    def select_threshold(kind: str) -> float:
        for threshold in np.arange(50, 100) / 100:
            accepted_labels = labels[(kinds == kind) & (probabilities >= threshold)]
            if accepted_labels.sum() >= target_precision * len(accepted_labels):
                return float(threshold)
        return 1.0

    return PiiDetector(
        trees, calibration, {kind: select_threshold(kind) for kind in KINDS}
    )


def redact_personal_data(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add ``pii_spans`` and ``redacted_text``, in which each span is replaced by ``[KIND]``.

    Spans use code point offsets and are sorted by kind and start. Well-formed email addresses, IPv4
    addresses, card numbers and international phone numbers are marked ``is_certain`` and always
    redacted; the detector adds further spans. A null text has no spans and stays null. Rows are
    processed independently, including duplicates, with no shuffle. Empty input returns an empty result.
    """

    def redact_batch(column: pa.Array) -> tuple[list, list]:
        spans = [[]] * len(column)
        redacted = [None] * len(column)
        matches_prefilter = pc.match_substring_regex(
            column.fill_null(""), PREFILTER_PATTERN
        )
        for row, text in zip(
            np.flatnonzero(matches_prefilter),
            to_python_strings(column.filter(matches_prefilter)),
        ):
            if detections := detector.find(text):
                spans[row], redacted[row] = detections, _redact_spans(text, detections)
        return spans, redacted

    annotated = annotate(
        docs, redact_batch, f"pii_spans {_PII_SPANS_TYPE}, redacted_text string"
    )
    return annotated.withColumn("redacted_text", coalesce("redacted_text", "text"))


def _redact_spans(text: str, spans: list[tuple]) -> str:
    """Replace spans with placeholders. Overlapping validated spans of different kinds share the first placeholder."""
    parts, cursor = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
