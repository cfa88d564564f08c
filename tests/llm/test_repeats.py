"""Tests for byte- and word-level substring deduplication against brute-force references."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milepost.llm import duckdb_sql, queries
from milepost.llm.count_min import (
    locate_counters,
    merge_and_estimate,
    build_partition_sketch,
)
from milepost.llm.repeated_bytes import remove_repeated_bytes
from milepost.llm.repeated_words import remove_repeated_words
from milepost.llm.suffix_array import suffix_array
from milepost.llm.text import TextBatch
from milepost.sources.tables import table_path
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    check_and_collect,
    documents,
    edge_case_texts,
    generate_text,
    read_stored_rows,
)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.text("ab", max_size=60).map(str.encode) | st.binary(max_size=30), max_size=6
    )
)
def test_suffix_array_matches_sorted_suffixes(texts):
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    expected = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    assert suffix_array(TextBatch.of(pa.array(texts, pa.binary()))).tolist() == expected


@pytest.mark.parametrize(
    ("min_bytes", "shard_bytes"),
    [(200, 1 << 18), (31, 100)],
    ids=["usual", "crowded_anchors"],
)
def test_removes_all_bytes_of_duplicate_substrings(spark, min_bytes, shard_bytes):
    rows = check_and_collect(
        remove_repeated_bytes(
            documents(spark, edge_case_texts()), min_bytes, shard_bytes
        )
    )
    actual = {
        row.doc_id: (row.n_bytes, row.n_removed, len(row.removed_spans), row.kept_bytes)
        for row in rows
    }
    assert actual == brute_force.without_repeated_bytes(edge_case_texts(), min_bytes)


def test_byte_dedup_removes_all_occurrences_regardless_of_doc_id(spark):
    duplicate_text, first, second, boundary_text = (
        generate_text(60, seed, "abc")[:200] for seed in range(4)
    )
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, first),
        (None, second),
        (None, duplicate_text + "!"),
        (2, boundary_text[:199]),
        (3, boundary_text),
    ]
    result = check_and_collect(remove_repeated_bytes(documents(spark, rows)))
    expected = [
        (1, ""),
        (1, ""),
        (1, first),
        (None, second),
        (None, "!"),
        (2, boundary_text[:199]),
        (3, boundary_text),
    ]
    assert_same_rows(((row.doc_id, row.kept_text) for row in result), expected)


def test_suffix_array_dedup_matches_brute_force_on_sample_data(spark, sample_data):
    expected = brute_force.without_repeated_bytes(
        dict(read_stored_rows(sample_data, "documents", "doc_id", "text")), 200
    )
    hashed_rows = [
        (doc_id, *counts, sha256(kept_bytes).hexdigest())
        for doc_id, (*counts, kept_bytes) in expected.items()
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, sample_data), hashed_rows)


def test_merged_sketches_have_no_false_negatives_and_few_false_positives():
    items = np.random.default_rng(0).integers(0, 2**64, 1_000_000, np.uint64)
    partitions = [items[:600_000], items[500_000:], np.repeat(items[:10], 50)]
    sketch_entries = np.concatenate(
        [
            build_partition_sketch(locate_counters(partition, n_shards=1))
            for partition in partitions
        ]
    )
    is_flagged = merge_and_estimate(sketch_entries.astype(np.uint32)) > 1
    is_duplicate = np.isin(
        sketch_entries,
        locate_counters(
            np.concatenate([items[:10], items[500_000:600_000]]), n_shards=1
        ),
    )
    assert is_flagged[is_duplicate].all() and is_flagged[~is_duplicate].mean() < 0.03


@pytest.mark.parametrize(("window", "block_bytes"), [(20, 1 << 23), (3, 15_000)])
def test_keeps_only_first_occurrence_of_word_ngram(spark, window, block_bytes):
    rows = check_and_collect(
        remove_repeated_words(documents(spark, edge_case_texts()), window, block_bytes)
    )
    actual = {
        row.doc_id: (
            row.n_words,
            row.n_removed,
            brute_force.WORD.findall(row.kept_text),
        )
        for row in rows
    }
    assert actual == brute_force.without_repeated_words(edge_case_texts(), window)


def test_word_dedup_preserves_identical_rows_and_orders_null_ids_last(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (5, "x y z"),
        (None, "q\na b c\nr"),
        (None, "x y z"),
    ]
    result = check_and_collect(remove_repeated_words(documents(spark, rows), window=3))
    expected = [(5, "a b c"), (5, "a b c"), (5, "x y z"), (None, "q\n\nr"), (None, "")]
    assert_same_rows(((row.doc_id, row.kept_text) for row in result), expected)


def test_substring_dedup_matches_sql_on_sample_data(spark, sample_data):
    documents_path = table_path(sample_data, "documents")
    statement = f"WITH documents AS (FROM '{documents_path}') FROM ({duckdb_sql.SUBSTRING_DEDUP})"
    assert_matches_sql(
        queries.substring_dedup(spark, sample_data), sample_data, statement
    )


@pytest.mark.parametrize("operator", [remove_repeated_bytes, remove_repeated_words])
def test_removes_nothing_when_all_texts_are_shorter_than_window(spark, operator):
    result_df = operator(documents(spark, {1: None, 2: "short"})).select(
        "doc_id", "n_removed", "kept_text"
    )
    assert_same_rows(result_df, [(1, 0, ""), (2, 0, "short")])
