"""Deduplicate word sequences, keeping the first occurrence. A count-min sketch avoids shuffling unique ones.

The corpus is hash-partitioned into blocks. In the first pass, each block builds a sketch of its windows.
Each sketch shard merges its slice of every block's sketch and returns one bit per entry, indicating
whether it is estimated to repeat. In the second pass, only those candidate windows are grouped by
128-bit fingerprint. There is one shard per block, so the sketch's error rate is independent of corpus
size, and the sketch is never collected or broadcast.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from milepost.llm.arrays import sizes_to_bounds, bounds_to_group_ids, mix_hash64
from milepost.llm.batches import columns, pack_records, text_chunk_slices, unpack_field
from milepost.llm.count_min import (
    locate_counters,
    merge_and_estimate,
    build_partition_sketch,
)
from milepost.llm.frames import (
    ROW_KEY,
    join_on_row_key,
    select_keyed_texts,
    make_text_udf,
    materialize_and_release_shuffle,
    with_struct_fields,
)
from milepost.llm.text import SPANS, Spans, TextBatch, WordBatch
from milepost.operators.placement import get_target_parallelism

# Size of each block's candidate lookup table, which is indexed by the low bits of the sketch cells.
_FILTER_SIZE = 1 << 24


def remove_repeated_words(
    docs: DataFrame, window: int = 20, block_bytes: int = 1 << 23
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by position. Words are split on ASCII whitespace and
    compared without normalization. Adds ``n_words``, ``n_removed``, ``removed_spans`` (as word offsets)
    and ``kept_text``, which preserves the whitespace around removed spans.

    A null text has no words. Null ids sort last, and texts with the same id are ordered by hash.
    Duplicate rows count as one document and get the same result. Empty input returns an empty result.
    Each task holds about ``block_bytes`` of text at a time and needs 20 times that in working memory.
    """
    texts = select_keyed_texts(docs)
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_blocks = max(
        ceil(n_bytes / block_bytes), docs.sparkSession.sparkContext.defaultParallelism
    )
    blocks = _group_round_robin(
        texts.withColumn("block", pmod(xxhash64(*ROW_KEY), lit(n_blocks))),
        "block",
        n_blocks,
    )

    estimates = materialize_and_release_shuffle(
        _estimate_repeats(blocks, window, n_blocks)
    )
    spans = materialize_and_release_shuffle(
        _find_duplicate_spans(
            _find_candidate_windows(blocks, estimates, window, n_blocks),
            window,
            n_blocks,
        )
    )
    remove_spans_udf = make_text_udf(
        _remove_spans,
        f"n_words long, n_removed long, removed_spans {SPANS}, kept_text string",
    )
    return with_struct_fields(
        join_on_row_key(docs, spans), remove_spans_udf("text", "removed_spans")
    )


def _estimate_repeats(blocks: GroupedData, window: int, n_shards: int) -> DataFrame:
    """For each block and shard, flag the block's sketch entries whose merged count estimate exceeds one."""

    def build_sketch(block: pa.Table) -> pa.Table:
        hashes = [
            words.window_hashes(window)[words.window_starts(window)[0]]
            for words in _iter_block_words(block)
        ]
        entries = build_partition_sketch(
            locate_counters(np.concatenate(hashes), n_shards)
        )
        packed = pack_records(entries >> 32, cells=entries.astype(np.uint32))
        return packed.append_column("block", pa.repeat(block["block"][0], len(packed)))

    def merge_sketches(packed: pa.Table) -> pa.Table:
        cells = TextBatch.of(packed["cells"])
        is_repeated = pa.ListArray.from_arrays(
            cells.bounds // 4, merge_and_estimate(cells.data.view(np.uint32)) > 1
        )
        return pa.table(
            {
                "block": packed["block"],
                "shard": packed["address"],
                "is_repeated": is_repeated,
            }
        )

    sketches = blocks.applyInArrow(
        build_sketch, "address long, cells binary, block int"
    )
    shards = _group_round_robin(sketches, "address", n_shards)
    return shards.applyInArrow(
        merge_sketches, "block int, shard int, is_repeated array<boolean>"
    )


def _find_candidate_windows(
    blocks: GroupedData, estimates: DataFrame, window: int, n_shards: int
) -> DataFrame:
    """Return windows estimated to repeat, packed by fingerprint. ``place`` encodes the row tag and word offset."""

    def select_candidates(block: pa.Table, block_estimates: pa.Table) -> pa.Table:
        ids, tags = columns(block, *ROW_KEY)
        chunks = []
        for words in _iter_block_words(block):
            starts, n_windows = words.window_starts(window)
            chunks.append(
                (
                    *(words.window_hashes(window, seed)[starts] for seed in (0, 1)),
                    n_windows,
                )
            )
        first_hash, second_hash, n_windows = map(np.concatenate, zip(*chunks))
        del chunks

        is_repeated = (
            block_estimates.sort_by("shard")["is_repeated"].combine_chunks().flatten()
        )
        repeated_entries = build_partition_sketch(
            locate_counters(first_hash, n_shards)
        )[is_repeated.to_numpy(zero_copy_only=False)]
        candidate_filter = np.zeros(_FILTER_SIZE, bool)
        candidate_filter[repeated_entries.view(np.int64) & _FILTER_SIZE - 1] = True
        candidates = np.flatnonzero(
            candidate_filter[first_hash.view(np.int64) & _FILTER_SIZE - 1]
        )

        bounds = sizes_to_bounds(n_windows)
        row = bounds_to_group_ids(bounds)[candidates]
        fingerprint = _pack_pairs(first_hash[candidates], second_hash[candidates])
        position = tags[row].astype(np.int64) << 32 | candidates - bounds[row]
        # Route only each block's earliest occurrence by fingerprint, so frequent windows cannot cause skew.
        is_later = _is_later_occurrence(fingerprint, ids[row], position)
        target_shard = np.where(
            is_later, block["block"][0].as_py(), second_hash[candidates] % n_shards
        )
        return pack_records(
            target_shard,
            fingerprint=fingerprint,
            id=ids[row],
            place=position,
            is_later=is_later,
        )

    return blocks.cogroup(
        _group_round_robin(estimates, "block", n_shards)
    ).applyInArrow(
        select_candidates,
        "address long, fingerprint binary, id binary, place binary, is_later binary",
    )


def _find_duplicate_spans(
    candidates: DataFrame, window: int, n_blocks: int
) -> DataFrame:
    """Return each row's ``removed_spans``, covering all but the earliest window for each fingerprint."""

    def select_duplicates(packed: pa.Table) -> pa.Table:
        ids = unpack_field(packed, "id", np.int64)
        position = unpack_field(packed, "place", np.int64)
        is_later = unpack_field(packed, "is_later", bool) | _is_later_occurrence(
            unpack_field(packed, "fingerprint", "V16"), ids, position
        )
        ids, position = ids[is_later], position[is_later]
        return pack_records(
            mix_hash64((ids ^ position >> 32).view(np.uint64)) % n_blocks,
            id=ids,
            place=position,
        )

    def merge_spans(packed: pa.Table) -> pa.Table:
        position = unpack_field(packed, "place", np.int64)
        row, keys = _factorize_pairs(
            _pack_pairs(unpack_field(packed, "id", np.int64), position >> 32)
        )
        start = position.astype(np.int32)
        spans = Spans(row, start, start + window).merged().to_arrow(len(keys))
        return pa.table(
            {
                "id": keys[:, 0],
                "tag": keys[:, 1].astype(np.int32),
                "removed_spans": spans,
            }
        )

    duplicates = _group_round_robin(candidates, "address", n_blocks).applyInArrow(
        select_duplicates, "address long, id binary, place binary"
    )
    return _group_round_robin(duplicates, "address", n_blocks).applyInArrow(
        merge_spans, f"id long, tag int, removed_spans {SPANS}"
    )


def _group_round_robin(df: DataFrame, group_col: str, n_groups: int) -> GroupedData:
    """Group by a zero-based id, partitioned round-robin; hashing could put several large groups in one partition."""
    n_partitions = min(n_groups, 4 * get_target_parallelism(df.sparkSession))
    return (
        df.withColumn(group_col, col(group_col).cast("int"))
        .repartitionById(n_partitions, group_col)
        .groupBy(group_col)
    )


def _iter_block_words(block: pa.Table) -> Iterator[WordBatch]:
    for chunk in text_chunk_slices(block["text"]):
        yield WordBatch.of(TextBatch.of(block["text"][chunk]))


def _pack_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.column_stack([first, second]).ravel().view("V16")


def _factorize_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode pairs of 64-bit integers, returning each pair's index and the distinct pairs."""
    column = pa.Array.from_buffers(
        pa.binary(16), len(pairs), [None, pa.py_buffer(pairs.view(np.uint8))]
    )
    encoded = column.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), TextBatch.of(
        encoded.dictionary
    ).data.view(np.int64).reshape(-1, 2)


def _is_later_occurrence(
    fingerprint: np.ndarray, ids: np.ndarray, position: np.ndarray
) -> np.ndarray:
    """Flag windows whose fingerprint has an earlier occurrence, ordered by id and then position."""
    group_ids, distinct_fingerprints = _factorize_pairs(fingerprint)
    is_earliest = np.ones(len(group_ids), bool)
    for sort_key in (ids, position):
        group_min = np.full(len(distinct_fingerprints), np.iinfo(np.int64).max)
        np.minimum.at(group_min, group_ids[is_earliest], sort_key[is_earliest])
        is_earliest &= sort_key == group_min[group_ids]
    return ~is_earliest


def _remove_spans(column: pa.Array, found: pa.ListArray) -> tuple:
    words = WordBatch.of(TextBatch.of(column))
    spans = Spans.of(found)
    n_texts = len(column)
    return (
        words.counts(),
        spans.covered(n_texts),
        spans.to_arrow(n_texts),
        words.text_without(spans).to_arrow(),
    )
