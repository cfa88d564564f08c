"""Flat array representations of a text column: bytes, words and spans of either."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from milepost.llm.arrays import (
    sizes_to_bounds,
    chain_hashes,
    group_sums,
    bounds_to_group_ids,
    concat_ranges,
    mix_hash64,
    sliding_reduce,
)

SPANS = "array<struct<start: int, end: int>>"
WHITESPACE = b" \t\n\v\f\r"
# All non-alphanumeric ASCII characters.
PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# 2**32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Spans:
    """Half-open ranges of bytes or words, each relative to the start of the text at index ``owner``."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, column: pa.ListArray) -> Self:
        """Build from a column with one list of spans per text; nulls are treated as empty lists."""
        flattened = column.flatten()
        sizes = pc.list_value_length(column).fill_null(0).to_numpy()
        return cls(
            bounds_to_group_ids(sizes_to_bounds(sizes)),
            flattened.field("start").to_numpy(),
            flattened.field("end").to_numpy(),
        )

    def merged(self) -> Self:
        """Merge overlapping and adjacent spans and return them in sorted order."""
        base = self.owner.astype(np.int64) << 32
        starts = np.sort(base + self.start)
        ends = np.sort(base + self.end)
        is_gap = np.ones(len(starts) + 1, bool)
        is_gap[1:-1] = starts[1:] > ends[:-1]
        starts = starts[is_gap[:-1]]
        ends = ends[is_gap[1:]]
        return Spans(starts >> 32, starts.astype(np.int32), ends.astype(np.int32))

    def bounds(self, n_texts: int) -> np.ndarray:
        """Return the offsets of each text's spans. The spans must already be merged."""
        return np.searchsorted(self.owner, np.arange(n_texts + 1))

    def covered(self, n_texts: int) -> np.ndarray:
        """Return the total span length per text. The spans must already be merged."""
        return group_sums(
            (self.end - self.start).astype(np.int64), self.bounds(n_texts)
        )

    def to_arrow(self, n_texts: int) -> pa.ListArray:
        """Convert merged spans to an Arrow array with one list per text."""
        fields = [pa.array(self.start, pa.int32()), pa.array(self.end, pa.int32())]
        return pa.ListArray.from_arrays(
            self.bounds(n_texts), pa.StructArray.from_arrays(fields, ["start", "end"])
        )


@dataclass(frozen=True)
class TextBatch:
    """The concatenated bytes of a batch of texts; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build from a string or binary column; nulls are treated as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def lower(self) -> Self:
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return TextBatch(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds
        )

    def without(self, spans: Spans) -> Self:
        """Return the texts with the given merged byte spans removed."""
        text_offsets = self.bounds[spans.owner]
        cut_points = np.column_stack(
            [text_offsets + spans.start, text_offsets + spans.end]
        ).ravel()
        segment_lengths = np.diff(cut_points, prepend=0, append=len(self.data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        return TextBatch(
            self.data[keep_mask],
            self.bounds - sizes_to_bounds(spans.covered(len(self))),
        )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts as ranges of ``texts.data``; ``bounds`` holds each text's word offsets."""

    texts: TextBatch
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch, separators: bytes = WHITESPACE) -> Self:
        """Split the texts into words, defined as maximal runs of non-separator bytes."""
        lookup_table = bytearray(b"\1" * 256)
        for separator in separators:
            lookup_table[separator] = 0
        is_word_byte = np.frombuffer(texts.data.tobytes().translate(lookup_table), bool)
        is_boundary = np.ones(len(is_word_byte) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[texts.bounds] = True
        start = np.flatnonzero(is_word_byte & is_boundary[:-1])
        last = np.flatnonzero(is_word_byte & is_boundary[1:])
        return cls(texts, start, last + 1, np.searchsorted(start, texts.bounds))

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each whole word; different seeds give independent hashes."""
        blocks = sliding_uint64(self.texts.data)
        lengths = self.end - self.start
        key = mix_hash64(np.array([seed + 1], np.uint64))
        hashes = mix_hash64(
            (blocks[self.start] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) ^ key
        )

        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_blocks)
        offsets = 8 * concat_ranges(1, n_extra_blocks)
        extra_blocks = (
            blocks[self.start[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_words] += group_sums(
            mix_hash64(extra_blocks ^ mix_hash64(offsets.view(np.uint64) + key)),
            sizes_to_bounds(n_extra_blocks),
        )
        return mix_hash64(hashes + lengths.view(np.uint64))

    def window_starts(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index of every sliding window within a text, and each text's window count."""
        n_windows = np.maximum(self.counts() - window_size + 1, 0)
        return concat_ranges(self.bounds[:-1], n_windows), n_windows

    def window_hashes(self, window_size: int, seed: int = 0) -> np.ndarray:
        """Hash the ``window_size`` words starting at each word. Only valid at ``window_starts``."""
        return sliding_reduce(self.hashes(seed), window_size, chain_hashes)

    def text_without(self, spans: Spans) -> TextBatch:
        """Return the texts with the given merged word spans removed, keeping the separators around each span."""
        word_offsets = self.bounds[spans.owner]
        text_offsets = self.texts.bounds[spans.owner]
        start = self.start[word_offsets + spans.start]
        end = self.end[word_offsets + spans.end - 1]
        return self.texts.without(
            Spans(spans.owner, start - text_offsets, end - text_offsets)
        )


def to_python_strings(column: pa.Array) -> list[str]:
    """Convert a string column to Python strings; nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in column.cast(pa.large_binary()).to_pylist()
    ]


def to_code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def iter_ngram_hashes(code_points: np.ndarray, max_length: int) -> Iterator[np.ndarray]:
    """Yield the 32-bit hashes of all character n-grams, for n from 1 to ``max_length``. Use their high bits."""
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for prefix_length in range(max_length):
        prefix_hashes = hashes[:-1]
        hashes = (
            prefix_hashes ^ prefix_hashes >> 15 ^ code_points[prefix_length:]
        ) * _HASH_MULTIPLIER
        yield hashes
