"""Remove long repeated byte strings from a corpus using sharded suffix arrays.

A window's anchor is its minimizer: the lowest-hash substring of about a third of the window's length.
Identical windows therefore share an anchor. Consecutive windows with the same anchor form a segment.
All segments for an anchor go into one suffix array, where identical windows are adjacent, so sharding
never misses a duplicate.

Segments are first shuffled as 128-bit hash keys. A segment with a unique anchor has no duplicates, and
identical segments are deduplicated, so only distinct segments that share an anchor are suffix-sorted.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    length,
    lit,
    make_valid_utf8,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from milepost.llm.arrays import (
    sizes_to_bounds,
    chain_hashes,
    bounds_to_group_ids,
    chunk_slices,
    concat_ranges,
    run_bounds,
    mix_hash64,
    sliding_reduce,
)
from milepost.llm.batches import columns, rebatch_by_key
from milepost.llm.frames import (
    ROW_KEY,
    join_on_row_key,
    select_keyed_texts,
    make_text_udf,
    materialize_and_release_shuffle,
    with_struct_fields,
)
from milepost.llm.suffix_array import suffix_array
from milepost.llm.text import SPANS, Spans, TextBatch, sliding_uint64
from milepost.operators.joins import join_lookup, union_all
from milepost.operators.placement import get_target_parallelism, repartition_small_input
from milepost.sources.workspace import materialize

_SEGMENT_KEY = ["anchor", "fingerprint"]
_WINDOW_BATCH_SIZE = 1 << 15


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal runs, as UTF-8 byte offsets),
    ``kept_bytes`` and ``kept_text``, where a partially removed character becomes U+FFFD. All
    occurrences are removed, including overlapping ones within a text; matches never span texts.
    Null text is treated as empty. Each row is a separate document regardless of its id, so duplicate
    rows match each other and both have their text removed. Empty input returns an empty result.

    Each suffix array covers about ``shard_bytes``. Skewed anchors with more distinct text than that
    are split into individual windows, which are spread across all tasks and only need to be counted.
    """
    if min_bytes < 8 or not min_bytes <= shard_bytes <= 1 << 19:
        raise ValueError("need 8 <= min_bytes <= shard_bytes <= 524288")
    texts = select_keyed_texts(docs)
    segments = materialize_and_release_shuffle(
        _find_shared_anchor_segments(texts, min_bytes)
    )
    distinct_segments = materialize(
        segments.groupBy(*_SEGMENT_KEY)
        .agg(
            count("*").alias("copies"),
            F.min(struct(*ROW_KEY, "start", "end")).alias("first"),
        )
        .select(*_SEGMENT_KEY, "copies", "first.*")
    )
    candidates = materialize_and_release_shuffle(
        _with_segment_bytes(
            _find_partial_match_candidates(distinct_segments, shard_bytes), texts
        )
    )

    # Duplicate input rows each emit the same segments, so deduplicate before searching.
    shard_matches = (
        candidates.filter("NOT is_crowded")
        .repartition(get_target_parallelism(docs.sparkSession), "anchor")
        .distinct()
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_search_shards, min_bytes, shard_bytes),
            "id long, tag int, start int, end int",
        )
    )
    duplicate_segments = segments.join(
        distinct_segments.filter("copies > 1"), _SEGMENT_KEY, "left_semi"
    ).drop(*_SEGMENT_KEY)
    matches = union_all(
        [
            shard_matches,
            duplicate_segments,
            _find_duplicate_windows(candidates.filter("is_crowded"), min_bytes),
        ]
    )
    spans = materialize_and_release_shuffle(
        matches.groupBy(*ROW_KEY).agg(
            collect_set(struct("start", "end")).alias("removed_spans")
        )
    )

    remove_spans_udf = make_text_udf(
        _remove_spans,
        f"n_bytes long, n_removed long, removed_spans {SPANS}, kept_bytes binary",
    )
    result = with_struct_fields(
        join_on_row_key(docs, spans), remove_spans_udf("text", "removed_spans")
    )
    return result.withColumn(
        "kept_text", make_valid_utf8(col("kept_bytes").cast("string"))
    )


def _find_shared_anchor_segments(texts: DataFrame, width: int) -> DataFrame:
    """Return segments whose anchor occurs more than once.

    One segment per anchor and batch contributes to the global count; the rest are salted to avoid skew.
    """
    # Sort so that a retried task builds the same batches and partitions every segment the same way.
    sorted_texts = repartition_small_input(texts).sortWithinPartitions(*ROW_KEY)
    segments = sorted_texts.mapInArrow(
        partial(_split_into_segments, width),
        "anchor long, fingerprint long, id long, tag int, start int, end int, n_nearby int, is_envoy boolean",
    )
    salted = segments.withColumn(
        "salt", when(~col("is_envoy"), F.hash(*ROW_KEY, "start"))
    )
    counted = salted.withColumn(
        "n", F.sum("n_nearby").over(Window.partitionBy("anchor", "salt"))
    )
    return counted.filter("n > 1").select(*_SEGMENT_KEY, *ROW_KEY, "start", "end")


def _split_into_segments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = TextBatch.of(batch["text"])
        chunks = [
            _extract_segments(texts, offset, width)
            for offset in range(0, len(texts.data) - width + 1, _WINDOW_BATCH_SIZE)
        ]
        if not chunks:
            continue
        anchor, fingerprint, row, start, end = map(np.concatenate, zip(*chunks))
        _, first_indices, group_ids, counts = np.unique(
            anchor, return_index=True, return_inverse=True, return_counts=True
        )
        yield pa.record_batch(
            {
                "anchor": anchor.view(np.int64),
                "fingerprint": fingerprint.view(np.int64),
                **_build_location_columns(batch, row, start, end),
                "n_nearby": counts[group_ids].astype(np.int32),
                "is_envoy": first_indices[group_ids] == np.arange(len(anchor)),
            }
        )


def _extract_segments(
    texts: TextBatch, offset: int, width: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, fingerprint, row index, start and end of each segment in one batch of windows."""
    data = texts.data[offset : offset + _WINDOW_BATCH_SIZE + width - 1]
    ngram_size = max(8, width // 24 * 8)
    ngram_hashes = sliding_reduce(
        mix_hash64(sliding_uint64(data).copy()), ngram_size, chain_hashes, covered=8
    )[: len(data) - ngram_size + 1]
    # Pack the position into the low bits so the minimum hash also gives its location; ties go to the leftmost.
    minimizers = sliding_reduce(
        ngram_hashes << 32 | np.arange(len(ngram_hashes), dtype=np.uint64),
        width - ngram_size + 1,
        np.minimum,
    )

    text_bounds = (
        texts.bounds[
            slice(*np.searchsorted(texts.bounds, [offset, offset + len(data)]))
        ]
        - offset
    )
    segment_bounds = np.union1d(
        run_bounds(minimizers),
        np.clip([text_bounds, text_bounds - width + 1], 0, len(minimizers)),
    )
    start = segment_bounds[:-1]
    end = segment_bounds[1:] + width - 1
    row = np.searchsorted(texts.bounds, start + offset, side="right") - 1
    in_one_text = end + offset <= texts.bounds[row + 1]
    row = row[in_one_text]
    start = start[in_one_text]
    end = end[in_one_text]

    fingerprint = (end - start).view(np.uint64)
    for step in range(0, 2 * width - ngram_size, ngram_size):
        fingerprint = chain_hashes(
            fingerprint, ngram_hashes[np.minimum(start + step, end - ngram_size)]
        )
    shift = offset - texts.bounds[row]
    return (
        ngram_hashes[minimizers[start].astype(np.uint32)],
        fingerprint,
        row,
        start + shift,
        end + shift,
    )


def _build_location_columns(
    batch: pa.Table | pa.RecordBatch,
    row: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> dict:
    ids, tags = columns(batch, *ROW_KEY)
    return {
        "id": ids[row],
        "tag": tags[row],
        "start": start.astype(np.int32),
        "end": end.astype(np.int32),
    }


def _find_partial_match_candidates(
    distinct_segments: DataFrame, shard_bytes: int
) -> DataFrame:
    """Return all distinct segments for anchors that have a non-duplicated segment, which may still match partially."""
    anchors = (
        distinct_segments.groupBy("anchor")
        .agg(
            F.min("copies").alias("fewest"),
            (F.sum(col("end") - col("start")) > shard_bytes).alias("is_crowded"),
        )
        .filter("fewest = 1")
    )
    return join_lookup(distinct_segments, anchors, "anchor")


def _with_segment_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    def extract_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, segment_batch = TextBatch.of(
                batch["text"]
            ), pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
            spans = Spans.of(batch["pieces"])
            for chunk in chunk_slices(spans.end - spans.start, 1 << 20):
                row = spans.owner[chunk]
                start = spans.start[chunk]
                end = spans.end[chunk]
                content = TextBatch(
                    source.data[concat_ranges(source.bounds[row] + start, end - start)],
                    sizes_to_bounds(end - start),
                )
                passthrough = {
                    name: segment_batch[name][chunk]
                    for name in ("anchor", "copies", "is_crowded")
                }
                yield pa.record_batch(
                    {
                        **_build_location_columns(batch, row, start, end),
                        **passthrough,
                        "bytes": content.to_arrow(),
                    }
                )

    segment = struct("start", "end", "anchor", "copies", "is_crowded")
    segments_by_row = segments.groupBy(*ROW_KEY).agg(
        collect_list(segment).alias("pieces")
    )
    return join_lookup(texts, segments_by_row, ROW_KEY).mapInArrow(
        extract_bytes,
        "id long, tag int, start int, end int, anchor long, copies long, is_crowded boolean, bytes binary",
    )


def _search_shards(
    width: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segments in rebatch_by_key(batches, "anchor"):
        anchor, start, end = columns(segments, "anchor", "start", "end")
        anchor_bounds = run_bounds(anchor)
        for shard in chunk_slices(
            np.diff(sizes_to_bounds(end - start)[anchor_bounds]), shard_bytes
        ):
            shard_start = anchor_bounds[shard.start]
            shard_stop = anchor_bounds[shard.stop]
            spans = find_repeated_spans(
                TextBatch.of(segments["bytes"][shard_start:shard_stop]), width
            )
            row = shard_start + spans.owner
            yield pa.record_batch(
                _build_location_columns(
                    segments, row, start[row] + spans.start, start[row] + spans.end
                )
            )


def find_repeated_spans(texts: TextBatch, width: int) -> Spans:
    """Return the byte spans covered by repeated windows in one shard, comparing adjacent suffix array entries."""
    text_ids = bounds_to_group_ids(texts.bounds)
    suffixes = suffix_array(texts)
    starts = suffixes[suffixes + width <= texts.bounds[text_ids[suffixes] + 1]]
    windows = np.lib.stride_tricks.sliding_window_view(texts.data, width)
    equals_previous = np.zeros(len(starts) + 1, bool)
    for offset in range(1, len(starts), _WINDOW_BATCH_SIZE):
        sorted_windows = windows[starts[offset - 1 : offset + _WINDOW_BATCH_SIZE]]
        equals_previous[offset : offset + len(sorted_windows) - 1] = (
            sorted_windows[1:] == sorted_windows[:-1]
        ).all(axis=1)
    repeated_starts = starts[equals_previous[:-1] | equals_previous[1:]]
    start = repeated_starts - texts.bounds[text_ids[repeated_starts]]
    return Spans(text_ids[repeated_starts], start, start + width).merged()


def _find_duplicate_windows(segments: DataFrame, width: int) -> DataFrame:
    """Explode segments into individual windows and return those that occur more than once."""
    windows = segments.withColumn(
        "skip", explode(sequence(lit(0), length("bytes") - width))
    ).select(
        *ROW_KEY,
        "anchor",
        xxhash64(substring("bytes", col("skip") + 1, width)).alias("fingerprint"),
        "copies",
        (col("start") + col("skip")).alias("start"),
    )
    duplicate_keys = (
        windows.groupBy(*_SEGMENT_KEY).agg(F.sum("copies").alias("n")).filter("n > 1")
    )
    return join_lookup(windows, duplicate_keys, _SEGMENT_KEY).select(
        *ROW_KEY, "start", (col("start") + width).alias("end")
    )


def _remove_spans(column: pa.Array, found: pa.ListArray) -> tuple:
    texts = TextBatch.of(column)
    spans = Spans.of(found).merged()
    return (
        np.diff(texts.bounds),
        spans.covered(len(texts)),
        spans.to_arrow(len(texts)),
        texts.without(spans).to_arrow(),
    )
