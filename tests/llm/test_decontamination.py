"""Tests for suffix automaton benchmark decontamination against a brute-force n-gram reference."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm import queries
from milepost.llm.decontamination import decontaminate
from milepost.llm.suffix_automaton import SuffixAutomaton
from milepost.sources.tables import create_local_df
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    check_and_collect,
    documents,
    edge_case_texts,
    generate_text,
    read_stored_rows,
)

ITEM_SCHEMA = "item_id long, text string"


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.text("ab", max_size=9), max_size=4), st.text("abc", max_size=30))
def test_automaton_finds_longest_match_and_windows_ending_at_each_position(items, text):
    automaton = SuffixAutomaton(list(enumerate(items)), window=4)
    for end, (state, length) in enumerate(automaton.stream(text), 1):
        assert length == max(
            n
            for n in range(end + 1)
            if any(text[end - n : end] in item for item in ["", *items])
        )
        sizes = {
            item_id: min(4, len(item)) for item_id, item in enumerate(items) if item
        }
        expected = {
            (size, item_id)
            for item_id, size in sizes.items()
            if size <= end and text[end - size : end] in items[item_id]
        }
        assert {
            (size, item_id)
            for size, item_ids in automaton.windows_ending(state, length)
            for item_id in item_ids
        } == expected


@pytest.mark.parametrize(
    "shard_bytes", [1 << 21, 500], ids=["one_automaton", "several"]
)
def test_matches_brute_force_on_edge_cases(spark, shard_bytes):
    passage = generate_text(70, seed=1)
    items = [
        (10, passage),
        (9, passage[:200].replace("a", "A")),
        (9, "One!"),
        (9, "One!"),
        (None, "ab, AB"),
        (3, None),
    ]
    result_df = decontaminate(
        documents(spark, edge_case_texts()),
        create_local_df(spark, items, ITEM_SCHEMA),
        shard_bytes=shard_bytes,
    )
    rows = check_and_collect(result_df)
    actual = {row.doc_id: (row.n_words, row.n_hit, row["items"]) for row in rows}
    assert actual == brute_force.benchmark_hits(edge_case_texts(), items, 13)
    assert all(row.clean_text == row.text for row in rows if not row.n_hit)


def test_flags_contamination_at_five_percent_and_removes_matches(spark):
    rows = [(1, "w " * 38 + "Test, ITEM."), (None, "w " * 39 + "test item")] * 2
    result_df = decontaminate(
        documents(spark, rows), create_local_df(spark, [(1, "test item")], ITEM_SCHEMA)
    )
    expected = [(True, "w " * 38 + ".", 2), (False, "w " * 39, 2)] * 2
    assert_same_rows(
        result_df.select("contaminated", "clean_text", "longest_match"), expected
    )


def test_matches_brute_force_on_sample_data(spark, sample_data):
    texts = dict(read_stored_rows(sample_data, "documents", "doc_id", "text"))
    hits = brute_force.benchmark_hits(
        texts, read_stored_rows(sample_data, "benchmark", "item_id", "text"), 13
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            0 < n_hit and n_words <= 20 * n_hit,
        )
        for doc_id, (n_words, n_hit, item_ids) in hits.items()
    ]
    assert_same_rows(
        queries.benchmark_decontamination(spark, sample_data).drop("longest_match"),
        expected,
    )
