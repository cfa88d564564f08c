"""Sets of word shingles and their MinHash signatures (Broder, 1997)."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from milepost.llm.arrays import chain_hashes, run_bounds, mix_hash64, sliding_reduce
from milepost.llm.batches import text_chunk_slices
from milepost.llm.text import TextBatch, WordBatch

SIGNATURE_LENGTH = 128

_MULTIPLIERS = (
    mix_hash64(np.arange(1, SIGNATURE_LENGTH + 1, dtype=np.uint64)).astype(np.uint32)[
        :, None
    ]
    | 1
)
_SHINGLE_BATCH_SIZE = 1024


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct ``width``-word shingles. A shorter text is one shingle."""
    for chunk in text_chunk_slices(texts):
        words = WordBatch.of(TextBatch.of(texts[chunk]).lower())
        hashes = words.hashes()
        shingles = mix_hash64(sliding_reduce(hashes, width, chain_hashes))
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start < width:
                yield mix_hash64(
                    sliding_reduce(hashes[start:stop], stop - start, chain_hashes)
                )
            else:
                doc_shingles = np.sort(shingles[start : stop - width + 1])
                yield doc_shingles[run_bounds(doc_shingles)[:-1]]


def signature(shingles: np.ndarray) -> bytes:
    """Compute the MinHash signature, keeping 16 bits of the minimum hash under each permutation."""
    odd_hashes = shingles.astype(np.uint32) | 1
    minima = np.full(SIGNATURE_LENGTH, 2**32 - 1, np.uint32)
    for start in range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE):
        np.minimum(
            minima,
            (_MULTIPLIERS * odd_hashes[start : start + _SHINGLE_BATCH_SIZE]).min(
                axis=1
            ),
            out=minima,
        )
    return (minima >> 1).astype(np.uint16).tobytes()


def to_signature_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of signatures to a matrix with one row per signature."""
    return TextBatch.of(column).data.view(np.uint16).reshape(-1, SIGNATURE_LENGTH)


def is_similar(a: np.ndarray, b: np.ndarray, min_percent: int) -> bool:
    """Return whether the Jaccard similarity of two sorted sets is at least ``min_percent`` percent."""
    n_shared = np.count_nonzero(b.take(b.searchsorted(a), mode="clip") == a)
    return 100 * n_shared >= min_percent * (len(a) + len(b) - n_shared)
