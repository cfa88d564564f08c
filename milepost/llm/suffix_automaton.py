"""A generalised suffix automaton over the words of test items (Blumer et al., 1987)."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Recognises every contiguous word sequence of any item, in space linear in the items' total length.

    An item's windows are its n-grams of ``window`` words, or the whole item if it is shorter.
    """

    def __init__(
        self, items: Sequence[tuple[str | None, Sequence[bytes]]], window: int
    ):
        self._moves: list[dict[bytes, int]] = [{}]
        self._link, self._length = [-1], [0]
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)
        self._windows = self._windows_by_state(items, window)

    def stream(self, words: Iterable[bytes]) -> Iterator[tuple[int, int]]:
        """For each word, yield the state and length of the longest match with any item that ends at that word."""
        transitions = self._moves
        suffix_links = self._link
        lengths = self._length
        state, match_length = _ROOT, 0
        for word in words:
            while state != _ROOT and word not in transitions[state]:
                state = suffix_links[state]
                match_length = lengths[state]
            if word in transitions[state]:
                state = transitions[state][word]
                match_length = match_length + 1
            yield state, match_length

    def windows_ending(self, state: int, match_length: int) -> list[tuple[int, set]]:
        """Return the size and item ids of each window that is a suffix of the match."""
        return [
            (size, item_ids)
            for size, item_ids in self._windows[state]
            if size <= match_length
        ]

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[bytes, int]
    ) -> int:
        self._length.append(length)
        self._link.append(suffix_link)
        self._moves.append(transitions)
        return len(self._moves) - 1

    def _extend(self, last_state: int, word: bytes) -> int:
        if word in self._moves[last_state]:
            return self._exact_target(last_state, word)
        new_state = self._add_state(self._length[last_state] + 1, _ROOT, {})
        state = last_state
        while state >= _ROOT and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= _ROOT:
            self._link[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: bytes) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self._moves[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._add_state(
            self._length[state] + 1, self._link[target], dict(self._moves[target])
        )
        self._link[target] = clone
        while state >= _ROOT and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _windows_by_state(
        self, items: Sequence[tuple[str | None, Sequence[bytes]]], window: int
    ) -> list[tuple]:
        """Record each window at its own state, then propagate it down the suffix link tree."""
        direct_windows = defaultdict(lambda: defaultdict(set))
        for item_id, words in items:
            size, state = min(window, len(words)), _ROOT
            for n_read, word in enumerate(words, 1):
                state = self._moves[state][word]
                while self._length[self._link[state]] >= size:
                    state = self._link[state]
                if n_read >= size:
                    direct_windows[state][size].add(item_id)

        windows = [()] * len(self._moves)
        for state in sorted(range(1, len(windows)), key=self._length.__getitem__):
            windows[state] = windows[self._link[state]] + tuple(
                direct_windows.get(state, {}).items()
            )
        return windows
