"""Non-recursive suffix sorting by Lyndon grouping (Baier, "Linear-time Suffix Sorting", CPM 2016).

Phase one groups the suffixes by their longest Lyndon prefix, processing groups in descending order.
Phase two sorts within each group, processing groups in ascending order. Both phases batch consecutive
independent groups into one vectorized operation.
"""

import numpy as np

from milepost.llm.arrays import sizes_to_bounds, run_bounds
from milepost.llm.text import TextBatch

# Three fields of this bit width are packed into one 64-bit sort key.
_KEY_BITS = 21
MAX_SYMBOLS = (1 << _KEY_BITS) - 1


def suffix_array(texts: TextBatch) -> np.ndarray:
    """Return all positions of ``texts.data``, sorted by the suffix within their own text, then by position."""
    n_sentinels = len(texts.bounds)
    # Each text is delimited by unique sentinels that sort before every byte.
    symbols = np.insert(
        texts.data.astype(np.int64) + n_sentinels, texts.bounds, np.arange(n_sentinels)
    )
    if len(symbols) > MAX_SYMBOLS:
        raise ValueError(
            f"one suffix array takes at most {MAX_SYMBOLS} bytes and end marks"
        )
    groups = _LyndonGroups(symbols)
    groups.refine_down_to(n_sentinels)
    return (np.cumsum(symbols >= n_sentinels) - 1)[groups.emit()[n_sentinels:]]


def _sort_key(
    major: np.ndarray, middle: np.ndarray, minor: np.ndarray | int
) -> np.ndarray:
    return major << 2 * _KEY_BITS | middle << _KEY_BITS | minor


class _LyndonGroups:
    """An ordered partition of suffixes. A group's members share a Lyndon prefix, called the group's context."""

    def __init__(self, symbols: np.ndarray):
        n, counts = len(symbols), np.bincount(symbols)
        # A group is a contiguous range of slots in ``order``, identified by its first slot.
        self.order = np.argsort(
            symbols.astype(np.min_scalar_type(len(counts))), kind="stable"
        )
        self.slot = np.empty(n, np.int64)
        self.slot[self.order] = np.arange(n)
        self.group = sizes_to_bounds(counts)[symbols]
        self.group_end = np.zeros(n, np.int64)
        self.group_end[self.group] = self.group + counts[symbols]
        # The nearest unprocessed suffix to the left; when a suffix is processed, this is its previous smaller suffix.
        self.previous = np.arange(-1, n - 1)
        self.context_end = np.arange(1, n + 1)
        # A processed suffix consists of ``repeats`` copies of its context, followed by the smaller suffix ``rest``.
        self.repeats = np.zeros(n, np.int64)
        self.rest = np.zeros(n, np.int64)

    def refine_down_to(self, min_slot: int) -> None:
        """Process the groups in descending order; each extends the contexts that end where its members begin."""
        stop, batch_size = len(self.order), 64
        while stop > min_slot:
            start = self._independent_from(
                self.group[self.order[max(stop - batch_size, min_slot)]], stop
            )
            self._append_to_previous(np.sort(self.order[start:stop]))
            stop, batch_size = start, min(2 * (stop - start) + 64, 4096)

    def _independent_from(self, start: int, stop: int) -> int:
        """Advance ``start`` until no two groups in ``[start, stop)`` have adjacent contexts in the text."""
        if self.group_end[start] == stop:
            return start
        # Skip the lowest group, which may be far larger than the requested batch.
        start = self.group_end[start]
        members = self.order[start:stop]
        groups = self.group[members]
        previous_groups = self.group[self.previous[members]]
        last_blocked_group = np.minimum(groups, previous_groups)[
            groups != previous_groups
        ].max()
        return max(start, self.group_end[last_blocked_group])

    def _append_to_previous(self, members: np.ndarray) -> None:
        previous = self.previous[members]
        is_run_start = np.ones(len(members) + 1, bool)
        is_run_start[1:-1] = previous[1:] != members[:-1]
        bounds = is_run_start.nonzero()[0]
        starts, stops = bounds[:-1], bounds[1:]
        lengths = stops - starts
        parents = previous[starts]
        tails = self.context_end[members[stops - 1]]
        self.repeats[members] = stops.repeat(lengths) - np.arange(len(members))
        self.rest[members] = tails.repeat(lengths)
        self.context_end[parents] = tails
        self.previous[tails] = parents
        self._promote(
            parents,
            _sort_key(self.group[parents], self.group[members[starts]], lengths),
        )

    def _promote(self, parents: np.ndarray, context_keys: np.ndarray) -> None:
        """Move suffixes with extended contexts to the end of their group, creating one group per new context."""
        sort_order = context_keys.argsort()
        parents = parents[sort_order]
        context_keys = context_keys[sort_order]
        old_groups = context_keys >> 2 * _KEY_BITS
        bounds = run_bounds(old_groups)
        n_moved = bounds[1:] - bounds[:-1]
        old_group_ends = self.group_end[old_groups] - n_moved.repeat(n_moved)
        target_slots = (
            old_group_ends + np.arange(len(parents)) - bounds[:-1].repeat(n_moved)
        )

        source_slots = self.slot[parents]
        target_suffixes = self.order[target_slots]
        self.slot[parents] = -1
        displaced = target_suffixes[self.slot[target_suffixes] >= 0]
        free_slots = source_slots[source_slots < old_group_ends]
        self.order[free_slots], self.slot[displaced] = displaced, free_slots
        self.order[target_slots], self.slot[parents] = parents, target_slots

        bounds = run_bounds(context_keys)
        new_groups = target_slots[bounds[:-1]]
        sizes = bounds[1:] - bounds[:-1]
        self.group_end[old_groups] = old_group_ends
        self.group_end[new_groups] = new_groups + sizes
        self.group[parents] = new_groups.repeat(sizes)

    def emit(self) -> np.ndarray:
        """Sort each group by the suffix following its context, which is in a lower group and so already sorted."""
        is_tied = self.group_end[self.group] - self.group > 1
        slots = np.flatnonzero(is_tied[self.order])
        members = self.order[slots]
        groups = self.group[members]
        tails = self.rest[members]
        keys = _sort_key(groups, self.repeats[members], 0)
        max_dependency = np.maximum.accumulate(
            np.where(is_tied[tails], self.group[tails], -1)
        )
        start = 0
        while start < len(slots):
            stop = max_dependency.searchsorted(groups[start])
            if stop < len(slots):
                stop -= slots[stop] - groups[stop]
            batch = slice(start, stop)
            sorted_members = members[batch][
                (keys[batch] | self.slot[tails[batch]]).argsort()
            ]
            self.order[slots[batch]], self.slot[sorted_members] = (
                sorted_members,
                slots[batch],
            )
            start = stop
        return self.order
