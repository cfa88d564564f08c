"""A sharded count-min sketch (Cormode and Muthukrishnan, 2005) that is never fully materialized.

Each shard has 16,384 tiles of two rows by 512 counters. An item increments one counter in each row of a
single tile, so a 32-bit cell id identifies both counters. Per-partition sketches are sparse lists of the
incremented cells. Their counts are capped at two, which is enough to tell unique items from duplicates.
"""

import numpy as np

_COLUMN_BITS = 9
_COUNTERS_PER_ROW = 1 << 32 - _COLUMN_BITS


def locate_counters(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map 64-bit item hashes to locations, with the shard in the high 32 bits and the cell in the low 32 bits."""
    return (hashes >> 32) * np.uint64(n_shards) >> 32 << 32 | hashes & np.uint64(
        0xFFFFFFFF
    )


def build_partition_sketch(locations: np.ndarray) -> np.ndarray:
    """Return a partition's sorted counter locations, keeping at most two occurrences of each."""
    sorted_locs = np.sort(locations)
    return np.concatenate(
        [sorted_locs[:2], sorted_locs[2:][sorted_locs[2:] != sorted_locs[:-2]]]
    )


def merge_and_estimate(cells: np.ndarray) -> np.ndarray:
    """Merge one shard's cells from all partitions and return the minimum of each cell's two counters.

    Every duplicate item gets an estimate of at least two, as do a few unique items (false positives).
    """
    tile_offsets = (cells >> 2 * _COLUMN_BITS << _COLUMN_BITS).astype(np.int64)
    estimates = []
    for row in range(2):
        indices = tile_offsets | cells >> row * _COLUMN_BITS & (1 << _COLUMN_BITS) - 1
        counters = np.zeros(_COUNTERS_PER_ROW, np.uint32)
        np.add.at(counters, indices, np.uint32(1))
        estimates.append(counters[indices])
    return np.minimum(*estimates)
