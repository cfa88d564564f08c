"""Detect and remove benchmark contamination in training documents."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from milepost.llm.arrays import bounds_to_group_ids, run_bounds
from milepost.llm.frames import (
    ROW_KEY,
    annotate,
    join_on_row_key,
    select_keyed_texts,
    make_text_udf,
    with_struct_fields,
)
from milepost.llm.suffix_automaton import SuffixAutomaton
from milepost.llm.text import PUNCTUATION, SPANS, Spans, TextBatch, WordBatch
from milepost.operators.joins import union_all
from milepost.sources.workspace import materialize

_MATCH_SCHEMA = f"n_words long, n_hit long, hit_spans {SPANS}, items array<string>, longest_match int, clean_text string"
_VOCABULARY_FILTER_SIZE = 1 << 20


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_percent: int = 5,
    shard_bytes: int = 1 << 21,
) -> DataFrame:
    """Match documents against a benchmark (``item_id``, ``text``) and remove the overlapping spans.

    Matching ignores ASCII case and ASCII punctuation. A word is a hit if it is part of a ``window``-word
    n-gram found in an item, or of a full match of a shorter item. Adds ``n_words``, ``n_hit``,
    ``hit_spans`` (word offsets), ``items`` (distinct ids, sorted as strings), ``longest_match`` (the longest
    run shared with a single item among the hits), ``clean_text`` (the text without the spans) and
    ``contaminated`` (hits make up at least ``max_percent`` of the words, so the document should be dropped).

    Null text has no words and stays null. Items with no words match nothing; items with a null id produce hits
    but are not listed. Each row is evaluated independently, including duplicates. Either table may be empty.

    Documents are streamed through a suffix automaton of the items, without a shuffle. Each automaton indexes
    about ``shard_bytes`` of item text and uses 100 times that in memory. Larger benchmarks are split into
    shards, each of which requires a scan of the documents.
    """
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    n_shards = ceil(
        (items.agg(F.sum(octet_length("text") + 16)).first()[0] or 1) / shard_bytes
    )

    def build_matcher(shard: int) -> _BenchmarkMatcher:
        return _BenchmarkMatcher(
            items.filter(
                pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard
            ).toArrow(),
            window,
        )

    def match_shard(shard: int) -> DataFrame:
        annotated = annotate(
            select_keyed_texts(docs), build_matcher(shard), _MATCH_SCHEMA
        )
        return materialize(
            annotated.filter("n_hit > 0").select(
                *ROW_KEY, "hit_spans", "items", "longest_match"
            )
        )

    if n_shards == 1:
        matched = annotate(docs, build_matcher(0), _MATCH_SCHEMA)
    else:
        agg_exprs = [
            flatten(collect_set(name)).alias(name) for name in ("hit_spans", "items")
        ]
        hits_by_row = union_all(map(match_shard, range(n_shards))).groupBy(*ROW_KEY)
        joined = join_on_row_key(
            docs,
            hits_by_row.agg(*agg_exprs, F.max("longest_match").alias("longest_match")),
        )
        matched = with_struct_fields(
            joined,
            make_text_udf(_merge_matches, _MATCH_SCHEMA)(
                "text", "hit_spans", "items", "longest_match"
            ),
        )
    n_hit = col("n_hit")
    return matched.withColumns(
        {
            "clean_text": coalesce("clean_text", "text"),
            "contaminated": (n_hit > 0) & (100 * n_hit >= max_percent * col("n_words")),
        }
    )


class _BenchmarkMatcher:
    """Match texts against benchmark items using a suffix automaton and a vocabulary prefilter."""

    def __init__(self, items: pa.Table, window: int):
        words = _normalize_words(items["text"])
        sequences = [
            _extract_word_bytes(words, start, end)
            for start, end in zip(words.bounds, words.bounds[1:])
        ]
        self._automaton = SuffixAutomaton(
            list(zip(items["item_id"].to_pylist(), sequences)), window
        )
        self._shortest_window = min([window, *filter(None, map(len, sequences))])
        self._is_known = np.zeros(_VOCABULARY_FILTER_SIZE, bool)
        self._is_known[_vocabulary_filter_indices(words)] = True

    def __call__(self, column: pa.Array) -> tuple:
        words = _normalize_words(column)
        hits = []
        items = [set() for _ in range(len(column))]
        longest = [0] * len(column)
        for row, start, stop in self._known_stretches(words):
            matches = self._automaton.stream(_extract_word_bytes(words, start, stop))
            for end, (state, length) in enumerate(
                matches, start - int(words.bounds[row]) + 1
            ):
                if length >= self._shortest_window:
                    for size, item_ids in self._automaton.windows_ending(state, length):
                        hits.append((row, end - size, end))
                        items[row] |= item_ids
                        longest[row] = max(longest[row], length)
        return _build_match_fields(
            column,
            words,
            Spans(*np.array(hits, np.int64).reshape(-1, 3).T),
            items,
            longest,
        )

    def _known_stretches(self, words: WordBatch) -> Iterator[tuple[int, int, int]]:
        """Return the runs of in-vocabulary words long enough to match, since any other word resets the automaton."""
        in_vocab = self._is_known[_vocabulary_filter_indices(words)]
        row = bounds_to_group_ids(words.bounds)
        runs = run_bounds(in_vocab, row)
        (candidates,) = np.nonzero(
            in_vocab[runs[:-1]] & (np.diff(runs) >= self._shortest_window)
        )
        return zip(
            row[runs[candidates]].tolist(),
            runs[candidates].tolist(),
            runs[candidates + 1].tolist(),
        )


def _normalize_words(column: pa.Array) -> WordBatch:
    return WordBatch.of(TextBatch.of(column).lower(), PUNCTUATION)


def _vocabulary_filter_indices(words: WordBatch) -> np.ndarray:
    return words.hashes().view(np.int64) & _VOCABULARY_FILTER_SIZE - 1


def _extract_word_bytes(words: WordBatch, first: int, stop: int) -> list[bytes]:
    data = memoryview(words.texts.data)
    byte_ranges = zip(words.start[first:stop].tolist(), words.end[first:stop].tolist())
    return [data[start:end].tobytes() for start, end in byte_ranges]


def _merge_matches(
    column: pa.Array, spans: pa.ListArray, items: pa.ListArray, longest: pa.Array
) -> tuple:
    item_sets = [set(ids or ()) for ids in items.to_pylist()]
    return _build_match_fields(
        column,
        _normalize_words(column),
        Spans.of(spans),
        item_sets,
        longest.fill_null(0),
    )


def _build_match_fields(
    column: pa.Array,
    words: WordBatch,
    hits: Spans,
    items: list[set],
    longest: list[int] | pa.Array,
) -> tuple:
    """Build the ``_MATCH_SCHEMA`` fields. ``clean_text`` is null without hits, to avoid sending unchanged text back."""
    spans, n_texts = hits.merged(), len(column)
    n_hit = spans.covered(n_texts)
    original_words = WordBatch(
        TextBatch.of(column), words.start, words.end, words.bounds
    )
    clean_text = (
        original_words.text_without(spans)
        .to_arrow()
        .take(pa.array(np.arange(n_texts), mask=n_hit == 0))
    )
    return (
        words.counts(),
        n_hit,
        spans.to_arrow(n_texts),
        [sorted(ids - {None}) for ids in items],
        longest,
        clean_text,
    )
