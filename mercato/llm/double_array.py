"""Tries over integer codes in double-array form.

A state's children lie at ``base[state] + code``, and ``check`` there names the state they belong
to. Two reads thus decide a step, so numpy takes any number of texts' steps at once.
"""

from __future__ import annotations

import numpy as np

TESTED = 1 << 19  # slots looked at together when children need room


class DoubleArray:
    """Phrases of two to ``depth`` symbols and all that they begin with.

    ``phrases`` has one row per phrase, padded with zeros; no symbol is zero.
    """

    def __init__(self, phrases: np.ndarray):
        self.depth = phrases.shape[1]
        self.symbols = np.unique(phrases[phrases > 0])
        codes = np.where(phrases > 0, np.searchsorted(self.symbols, phrases) + 1, 0)
        lengths = (phrases > 0).sum(axis=1)
        width = len(self.symbols) + 1
        # A first symbol's state is its code.
        self.base = np.zeros(2 * width + 2 * len(phrases), np.int32)
        self.check = np.zeros(len(self.base), np.int32)
        self.check[:width] = -1
        self._free_from = width
        self.state = codes[:, 0].astype(np.int64)  # of each phrase
        for length in range(2, self.depth + 1):
            here = np.flatnonzero(lengths >= length)
            steps, step = np.unique(self.state[here] * width + codes[here, length - 1], return_inverse=True)
            self.state[here] = self._place(steps // width, steps % width)[step]
        used = np.flatnonzero(self.check)[-1] + 1
        self.base = self.base[:used].copy()
        self.check = np.concatenate([self.check[:used], np.zeros(width, np.int32)])  # any state may look this far

    def _place(self, parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Find room for all children; parents with many come first, as they fit in fewer places."""
        order = np.lexsort((codes, parents))
        parents, codes = parents[order], codes[order]
        starts = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]]) if len(parents) else np.empty(0, np.int64)
        sizes = np.diff(np.r_[starts, len(parents)])
        slots = np.empty(len(parents), np.int64)
        for i in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            part = slice(starts[i], starts[i] + sizes[i])
            slots[part] = self._first_fit(codes[part] - codes[starts[i]])
            self.check[slots[part]] = parents[starts[i]]
        single = starts[sizes == 1]
        free = np.flatnonzero(self.check == 0)[: len(single)]
        if len(free) < len(single):
            self._grow(len(single))
            free = np.flatnonzero(self.check == 0)[: len(single)]
        slots[single] = free
        self.check[free] = parents[single]
        self.base[parents] = slots - codes
        out = np.empty(len(parents), np.int64)
        out[order] = slots
        return out

    def _first_fit(self, offsets: np.ndarray) -> np.ndarray:
        tried, most = 16, max(16, TESTED // len(offsets))
        while True:
            window = self.check[self._free_from : self._free_from + 2 * tried]
            at = self._free_from + np.flatnonzero(window == 0)
            if len(self.check) <= self._free_from + 2 * tried + offsets[-1]:
                self._grow(2 * tried + int(offsets[-1]))
                continue
            taken = (self.check[at[:, None] + offsets] != 0).any(axis=1)
            if not taken.all():
                return at[np.argmin(taken)] + offsets
            self._free_from += tried  # too full for groups: left to single children
            tried = min(2 * tried, most)

    def _grow(self, more: int) -> None:
        more = max(more, len(self.check) // 2)
        self.base = np.concatenate([self.base, np.zeros(more, np.int32)])
        self.check = np.concatenate([self.check, np.zeros(more, np.int32)])

    def count(self, text: np.ndarray, times: np.ndarray | None = None) -> np.ndarray:
        """How often each state is reached from all places of ``text``, which ends with a zero.

        With ``times``, a place counts that many times.
        """
        counts = np.zeros(len(self.base), np.int64)
        times = np.ones(len(text), np.int64) if times is None else times
        at = np.searchsorted(self.symbols, text)
        at[at == len(self.symbols)] = 0
        codes = np.where(self.symbols[at] == text, at + 1, 0) if len(self.symbols) else at
        place = np.flatnonzero((codes > 0) & (times > 0))
        state = codes[place]
        for step in range(1, self.depth):
            code = codes[place + step]
            next_state = self.base[state] + code
            alive = (code > 0) & (self.check[next_state] == state)
            place, state = place[alive], next_state[alive]
            np.add.at(counts, state, times[place])
        return counts

    def spelled(self, state: np.ndarray) -> np.ndarray:
        """The phrase of each state, found on the way back to its first symbol; zeros stand before shorter ones."""
        symbols = np.append(np.uint64(0), self.symbols)
        phrases = np.zeros((len(state), self.depth), np.uint64)
        for place in reversed(range(self.depth)):
            parent = self.check[state]
            first = parent < 0
            phrases[:, place] = symbols[np.where(first, state, state - self.base[parent])]
            state = np.where(first, 0, parent)
        return phrases
