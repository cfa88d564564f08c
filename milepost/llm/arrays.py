"""NumPy idioms that the operators share inside their tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np

# The multipliers of the SplitMix64 generator's output function.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def chain_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hashes of ordered pairs of hashes."""
    chained = left >> 29
    chained ^= left
    chained *= _FIRST
    chained += right
    return chained


def sliding_reduce(
    values: np.ndarray, width: int, combine: Callable, covered: int = 1
) -> np.ndarray:
    """Combine every ``width`` consecutive places by doubling; each value stands for ``covered`` places already."""
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes begin, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element of consecutive groups, the number of its group."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``start <= i < start + size``, one range after the other."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where the runs of equal rows begin, followed by the number of rows."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        changes[1:-1] |= column[1:] != column[:-1]
    return changes.nonzero()[0]


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each consecutive group of rows; zero for an empty group."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    filled = bounds[1:] > bounds[:-1]
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled])
    return sums


def chunk_slices(sizes: np.ndarray, total: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``total`` plus their last element."""
    for start, stop in pairwise(
        run_bounds(sizes_to_bounds(sizes)[:-1] // total).tolist()
    ):
        yield slice(start, stop)


def label_connected_components(
    a: np.ndarray, b: np.ndarray, n_nodes: int
) -> np.ndarray:
    """For nodes numbered from 0, the least node that the edges ``(a, b)`` connect each to."""
    least = np.arange(n_nodes)
    while (apart := a != b).any():
        a, b = a[apart], b[apart]
        np.minimum.at(least, np.maximum(a, b), np.minimum(a, b))
        while (least != (further := least[least])).any():
            least = further
        a, b = least[a], least[b]
    return least


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Each row of logits as probabilities."""
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)
