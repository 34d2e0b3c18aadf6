"""An FM-index over a sequence of word codes, with array operations for many phrases at once.

The codes, last first in the order of what follows them, are kept in a wavelet tree whose
levels count zeros up to every position. Backward search narrows the range of suffixes that
begin with a phrase, word by word from its end. Every few suffixes have their position
stored; the others step back through the sequence to the next stored one.
"""

from __future__ import annotations

import numpy as np

# One position in this many is stored.
SAMPLING = 8


def sort_suffixes(codes: np.ndarray, bits: int) -> np.ndarray:
    """The order of all suffixes; the last code must be smaller than every other one."""
    size = len(codes)
    reach = max(1, 62 // bits)
    padded = np.concatenate([codes, np.zeros(reach, codes.dtype)]).astype(np.int64)
    key = np.zeros(size, np.int64)
    for i in range(reach):
        key = key << bits | padded[i : i + size]
    order = np.argsort(key, kind="stable")
    slots, key = np.arange(size), key[order]
    rank = np.empty(size, np.int64)
    while True:
        # The place of the first suffix with an equal key; those alone with theirs are done.
        first = np.r_[True, key[1:] != key[:-1]]
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(first, np.arange(len(slots)), 0))]
        tied = ~first | ~np.r_[first[1:], True]
        if not tied.any():
            return order
        slots = slots[tied]
        suffixes = order[slots]
        key = rank[suffixes] * (size + 1) + rank[suffixes + reach]
        by_key = np.argsort(key, kind="stable")
        order[slots], key = suffixes[by_key], key[by_key]
        reach *= 2


class FmIndex:
    """Finds phrases in ``codes`` (from 1 to ``most``)."""

    def __init__(self, codes: np.ndarray, most: int):
        bits = int(most).bit_length()
        codes = np.r_[codes, 0]
        order = sort_suffixes(codes, bits)
        self.size = len(codes)
        self.before = np.r_[0, np.cumsum(np.bincount(codes, minlength=most + 1))]
        level = codes[order - 1]
        self.levels: list[tuple[int, np.ndarray]] = []
        for bit in range(bits - 1, -1, -1):
            one = (level >> bit & 1).astype(bool)
            self.levels.append((bit, np.r_[0, np.cumsum(~one)]))
            level = np.concatenate([level[~one], level[one]])
        stored = order % SAMPLING == 0
        self.stored = np.r_[0, np.cumsum(stored)]
        self.positions = order[stored]

    def _rank(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each code stands in front of the first ``ends`` suffixes."""
        starts = np.zeros(len(ends), np.int64)
        for bit, zeros in self.levels:
            one = (codes >> bit & 1).astype(bool)
            ends = np.where(one, zeros[-1] + ends - zeros[ends], zeros[ends])
            starts = np.where(one, zeros[-1] + starts - zeros[starts], zeros[starts])
        return ends - starts

    def _step_back(self, suffixes: np.ndarray) -> np.ndarray:
        """The places of the suffixes that are one word longer."""
        codes = np.zeros(len(suffixes), np.int64)
        at, starts = suffixes, np.zeros(len(suffixes), np.int64)
        for bit, zeros in self.levels:
            one = zeros[at + 1] == zeros[at]
            codes |= one.astype(np.int64) << bit
            at = np.where(one, zeros[-1] + at - zeros[at], zeros[at])
            starts = np.where(one, zeros[-1] + starts - zeros[starts], zeros[starts])
        return self.before[codes] + at - starts

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each phrase (one a row, all of one length)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        live = np.arange(len(phrases))
        for column in range(phrases.shape[1] - 1, -1, -1):
            codes = phrases[live, column]
            low[live] = self.before[codes] + self._rank(codes, low[live])
            high[live] = self.before[codes] + self._rank(codes, high[live])
            live = live[low[live] < high[live]]
        high[low >= high] = low[low >= high]
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Where in the sequence each of ``suffixes`` begins."""
        found = np.empty(len(suffixes), np.int64)
        left, at, steps = np.arange(len(suffixes)), suffixes, 0
        while len(left):
            stored = self.stored[at + 1] > self.stored[at]
            found[left[stored]] = self.positions[self.stored[at[stored]]] + steps
            left, at = left[~stored], self._step_back(at[~stored])
            steps += 1
        return found
