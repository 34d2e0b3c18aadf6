"""Sets of hashed word shingles, computed for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5
BLOCK = 1 << 17
_POWERS = 1 << 12
_MIX = np.uint64(0xBF58476D1CE4E5B9)


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """White space flags, a random number per lower-cased byte, and odd powers."""
    space = np.zeros(256, bool)
    space[[32, *range(9, 14)]] = True
    random = np.random.default_rng(5)
    values = random.integers(1, 1 << 63, 256, np.uint64)
    values[65:91] = values[97:123]
    powers = random.integers(1, 1 << 63, _POWERS, np.uint64) | np.uint64(1)
    return space, values, powers


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(29))) * _MIX
    return h ^ (h >> np.uint64(32))


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``data``, which ends in white space, starts, and its hash."""
    space, values, powers = _tables()
    edge = np.flatnonzero(np.diff(np.r_[True, space[data]]))
    starts, ends = edge[::2], edge[1::2]
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    begun = np.zeros(len(data), np.int64)
    begun[starts] = starts
    place = np.arange(len(data)) - np.maximum.accumulate(begun)
    weighted = values[data] * powers[place % _POWERS]
    weighted[space[data]] = 0
    return starts, _mixed(np.add.reduceat(weighted, starts) + (ends - starts).astype(np.uint64))


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's 5-word shingles.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case. A text
    of fewer words is one shingle; a text without words has none.
    """
    sets: list[np.ndarray] = []
    group: list[bytes] = []
    size = 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= BLOCK:
            sets += _sets_of_group(group)
            group, size = [], 0
    return sets + _sets_of_group(group)


def _sets_of_group(texts: list[bytes]) -> list[np.ndarray]:
    if not texts:
        return []
    starts, words = _word_hashes(np.frombuffer(b" ".join(texts) + b" ", np.uint8))
    borders = np.searchsorted(starts, np.r_[0, np.cumsum([len(t) + 1 for t in texts])])
    factors = _tables()[2][:SHINGLE_WORDS]
    count = max(0, len(words) - SHINGLE_WORDS + 1)
    shingles = np.zeros(count, np.uint64)
    for i, factor in enumerate(factors):
        shingles += words[i : i + count] * factor
    shingles = _mixed(shingles)
    sets = []
    for low, high in zip(borders[:-1].tolist(), borders[1:].tolist()):
        if high - low >= SHINGLE_WORDS:
            sets.append(np.unique(shingles[low : high - SHINGLE_WORDS + 1]))
        elif high > low:
            short = (words[low:high] * factors[: high - low]).sum(dtype=np.uint64)
            sets.append(_mixed(np.array([short + np.uint64(high - low)])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
