"""Two-stage suffix sorting of many short texts at once, and repeats read off the result."""

from __future__ import annotations

import numpy as np


def _next_marked(marked: np.ndarray) -> np.ndarray:
    """For each position the nearest marked position at or after it (the last is marked)."""
    at = np.where(marked, np.arange(len(marked)), len(marked))
    return np.minimum.accumulate(at[::-1])[::-1]


def sort_suffixes(texts: list[bytes], starts: np.ndarray, depth: int) -> tuple[np.ndarray, bytes]:
    """Positions of the first ``starts[i]`` suffixes of each text, in order of ``depth`` bytes.

    Also returns the joined text that the positions refer to, in which each text is
    followed by an end mark that sorts before every byte. Only suffixes smaller than
    their successor are sorted directly. A larger one follows from its successor's
    place: a scan over the buckets of first bytes, in order, puts it next in its bucket.
    """
    joined = b"\0".join(texts) + b"\0"
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    begins = np.r_[0, ends[:-1] + 1]
    char = np.frombuffer(joined, np.uint8).astype(np.int16) + 1
    char[ends] = 0

    # A suffix is as its successor if both begin with the same byte.
    step = np.diff(char, append=0)
    step[ends] = 1
    decided = _next_marked(step != 0)
    larger = step[decided] < 0
    # What the last wanted suffix of each text rests on, down to one that is not induced.
    anchor = _next_marked(~larger)
    wanted = np.zeros(len(char) + 1, np.int32)
    np.add.at(wanted, begins, 1)
    np.add.at(wanted, begins + starts, -1)
    wanted = np.cumsum(wanted[:-1]) > 0
    direct = wanted & ~larger
    direct[anchor[begins + np.maximum(starts, 1) - 1]] = True

    # Past a text's end the bytes of the next one decide, beyond the depth that matters.
    marks = np.flatnonzero(direct & (char == 0))
    others = np.flatnonzero(direct & (char > 0))
    keys = [joined[i : i + depth] for i in others.tolist()]
    ranking = sorted(range(len(keys)), key=keys.__getitem__)
    seeds = np.r_[marks, others[np.array(ranking, np.int64)]]
    seed_borders = np.searchsorted(char[seeds], np.arange(258))

    buckets: list[list[np.ndarray]] = [[] for _ in range(257)]
    order = []
    for c in range(257):
        newest = np.concatenate(buckets[c]) if buckets[c] else seeds[:0]
        induced = []
        while len(newest):
            induced.append(newest)
            before = newest - 1
            before = before[before >= 0]
            newest = before[larger[before] & (char[before] == c)]
        bucket = np.concatenate([*induced, seeds[seed_borders[c] : seed_borders[c + 1]]])
        if not len(bucket):
            continue
        order.append(bucket)
        before = bucket - 1
        before = before[before >= 0]
        before = before[larger[before] & (char[before] > c)]
        if len(before):
            first = char[before]
            by_char = np.argsort(first, kind="stable")
            before, first = before[by_char], first[by_char]
            borders = np.flatnonzero(np.diff(first)) + 1
            for part in np.split(before, borders):
                buckets[char[part[0]]].append(part)
    positions = np.concatenate(order)
    return positions[wanted[positions]], joined


def neighbours_share(positions: np.ndarray, joined: bytes, depth: int) -> np.ndarray:
    """Whether each sorted suffix has a common prefix of ``depth`` bytes with the one before."""
    padded = joined + bytes(8)
    words = np.ndarray((len(joined),), "<u8", padded, strides=(1,))
    shares = np.zeros(len(positions), bool)
    left = np.arange(1, len(positions))
    for at in [*range(0, depth - 7, 8), max(0, depth - 8)]:
        left = left[words[positions[left] + at] == words[positions[left - 1] + at]]
    shares[left] = True
    return shares


def repeated_starts(texts: list[bytes], starts: np.ndarray, depth: int) -> list[np.ndarray]:
    """Per text, which of its first ``starts[i]`` strings of ``depth`` bytes occur twice.

    Every text must hold all the strings that start in it.
    """
    positions, joined = sort_suffixes(texts, starts, depth)
    same = neighbours_share(positions, joined, depth)
    same[:-1] |= same[1:]
    found = np.zeros(len(joined), bool)
    found[positions[same]] = True
    begins = np.r_[0, np.cumsum([len(t) + 1 for t in texts])[:-1]]
    return [found[b : b + n] for b, n in zip(begins.tolist(), starts.tolist())]
