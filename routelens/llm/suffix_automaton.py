"""A generalised suffix automaton over the words of benchmark items."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Hashable, Sequence
from typing import NamedTuple


class BenchmarkItem(NamedTuple):
    """A benchmark item. Matching any `window` consecutive words of it counts as contamination."""

    name: Hashable
    words: Sequence[bytes]
    window: int


class SuffixAutomaton:
    """Recognises every word-level substring of any item, with fewer than two states per word.

    A state represents the substrings that share a set of end positions. `depth` is the length of the longest one, and
    `link` is the suffix link: the state of their longest suffix with more end positions. State 0 is the empty string.
    """

    def __init__(self, items: Sequence[BenchmarkItem]):
        self.moves: list[dict[bytes, int]] = [{}]
        self.link, self.depth = [-1], [0]
        for item in items:
            state = 0
            for word in item.words:
                state = self._extend(state, word)

        self.windows: dict[int, dict[int, set]] = defaultdict(lambda: defaultdict(set))
        for item in items:
            self._mark_windows(item)

        # For each state's suffix link chain (inclusive): the nearest state with windows and the minimum window length.
        self.marked, self.shortest = [0] * len(self.moves), [sys.maxsize] * len(
            self.moves
        )
        for state in sorted(range(1, len(self.moves)), key=self.depth.__getitem__):
            window_lengths = self.windows.get(state, ())
            parent = self.link[state]
            self.marked[state] = state if window_lengths else self.marked[parent]
            self.shortest[state] = min([self.shortest[parent], *window_lengths])

    def scan(self, words: Sequence[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Return the merged spans of `words` that match an item's window, and the names of the matched items."""
        moves = self.moves
        link = self.link
        depth = self.depth
        shortest = self.shortest
        spans, matched_windows = [], set()
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in moves[state]:
                state = link[state]
                match_length = depth[state]
            if state := moves[state].get(word, 0):
                match_length += 1
                if match_length >= shortest[state]:
                    suffix_windows = self._windows_within(state, match_length)
                    matched_windows.update(suffix_windows)
                    start = end - max(length for _, length in suffix_windows)
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, end))
        return spans, {
            name
            for state, length in matched_windows
            for name in self.windows[state][length]
        }

    def _windows_within(self, state: int, match_length: int) -> list[tuple[int, int]]:
        """Return the state and length of each window that is a suffix of the current match."""
        windows = []
        while state := self.marked[state]:
            windows += [
                (state, length)
                for length in self.windows[state]
                if length <= match_length
            ]
            state = self.link[state]
        return windows

    def _mark_windows(self, item: BenchmarkItem) -> None:
        state = 0
        for end, word in enumerate(item.words, 1):
            state = self.moves[state][word]
            while self.depth[self.link[state]] >= item.window:
                state = self.link[state]
            if end >= item.window:
                self.windows[state][item.window].add(item.name)

    def _extend(self, last_state: int, word: bytes) -> int:
        if word in self.moves[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._add_state({}, 0, self.depth[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the state whose longest substring is that of `state` plus `word`, cloning a state if needed."""
        target = self.moves[state][word]
        if self.depth[target] == self.depth[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.depth[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _add_state(self, transitions: dict[bytes, int], link: int, depth: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.depth.append(depth)
        return len(self.moves) - 1
