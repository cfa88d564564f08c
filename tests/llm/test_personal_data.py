"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import time
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm import queries
from milepost.llm.pii.candidates import (
    find_validated_spans,
    find_candidate_lines,
    find_candidate_spans,
)
from milepost.llm.pii.detector import redact_personal_data, train_detector
from milepost.llm.pii.examples import generate_synthetic_examples
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    check_and_collect,
    documents,
    edge_case_texts,
    read_stored_rows,
)

PII_FRAGMENTS = [
    *"a_@.- \n+(é0",
    "25",
    "256",
    "x@y.z",
    "1.2.3.4",
    "4242 4242",
    "+1 555",
]
OBFUSCATED_PII_FRAGMENTS = [
    "jo",
    "é",
    ".org",
    " at web",
    " At web",
    "[AT]",
    " dot com",
    " Dot com",
    "(dOt)",
    "::a",
    "\n",
]


@pytest.fixture(scope="module")
def detector():
    return train_detector()


@settings(deadline=None, database=None, derandomize=True, max_examples=1000)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), min_size=5, max_size=25).map("".join))
def test_validated_spans_match_base_patterns(text):
    assert sorted(find_validated_spans(text, find_candidate_lines(text))) == sorted(
        brute_force.find_base_pii_matches(text)
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=1000)
@given(
    st.lists(st.sampled_from(OBFUSCATED_PII_FRAGMENTS), min_size=3, max_size=12).map(
        "".join
    )
)
def test_line_prefilter_preserves_all_candidate_spans(text):
    assert sorted(find_candidate_spans(text, find_candidate_lines(text))) == sorted(
        find_candidate_spans(text, [(0, len(text))])
    )


def test_precision_and_recall_on_held_out_examples(detector):
    n_correct = n_predicted = n_labeled = 0
    for text, labels in generate_synthetic_examples(1500, seed=1):
        predicted = {span[:3] for span in detector.find(text)}
        n_correct = n_correct + len(predicted & set(labels))
        n_predicted = n_predicted + len(predicted)
        n_labeled = n_labeled + len(labels)
    assert n_correct > 0.93 * n_predicted and n_correct > 0.93 * n_labeled


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        ("Please call me on 212-555-0147 tonight.", ["phone"]),
        ("Your order number 212-555-0147 has shipped.", []),
        ("Write to jo.doe [at] example [dot] org for details.", ["email"]),
        ("Write to jo.doe at example.com for details.", ["email"]),
        ("Contact jo at example.com for details.", ["email"]),
        ("Ask jo At example Dot com for details.", ["email"]),
        ("All 12 manuals are at example.com now.", []),
        ("The train leaves at 10.30 and tickets sell at 4.50 each.", []),
        ("Her SSN is 078-05-1120.", ["national_id"]),
        ('api_key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"', ["secret"]),
        ("Fixed in commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b last week.", []),
        ("The client connected from 2001:db8:85a3::8a2e:370:7334 twice.", ["ip"]),
        (
            "From 2021-03-15 12:30:45 on, 1 250 000 people paid 1999.99 euros (1914-1918).",
            [],
        ),
    ],
)
def test_classifies_ambiguous_spans_by_context(detector, text, kinds):
    assert [kind for kind, *_ in detector.find(text)] == kinds


@pytest.mark.parametrize("unit", ["a", "7", "a.", "1 ", "1.", "a@", "+1", " at a"])
def test_avoids_quadratic_runtime_on_pathological_input(detector, unit):
    start_time = time.process_time()
    detector.find(unit * 60_000 + "@ 1.2.3." + "0" * 5000)
    assert time.process_time() - start_time < 10


def test_redacts_only_pii(spark, detector):
    pii_text = "é\U0001f6a7 a@b.org, +1 (202) 555-0100 and 10.0.0.1 or 4242 4242 4242 4242; not 1.2.3.256"
    rows = check_and_collect(
        redact_personal_data(
            documents(spark, [*edge_case_texts().items(), *[(None, pii_text)] * 2]),
            detector,
        )
    )
    redacted = "é\U0001f6a7 [EMAIL], [PHONE] and [IP] or [CARD]; not 1.2.3.256"
    assert_same_rows(
        ((row.doc_id, row.redacted_text) for row in rows),
        [*edge_case_texts().items(), *[(None, redacted)] * 2],
    )


def test_validated_spans_match_brute_force_on_sample_data(spark, sample_data):
    texts = dict(read_stored_rows(sample_data, "documents", "doc_id", "text"))
    for row in queries.personal_data(spark, sample_data).collect():
        spans = brute_force.find_base_pii_matches(texts.pop(row.doc_id))
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in brute_force.BASE_PATTERNS
        )
    assert not texts
