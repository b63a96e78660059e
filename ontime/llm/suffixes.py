"""Which positions of a text begin a string of a given length that occurs again, by a suffix array.

The array is built by two-stage sorting.  Suffixes smaller than their successor
are sorted directly, eight bytes at a time, as deep as the length asks.  The
others follow from one scan over the buckets of first bytes: a suffix larger
than its successor stands in its bucket in the order of the successors.
Adjacent suffixes are then compared for their common prefix.
"""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray, length: int) -> np.ndarray:
    """The eight bytes from each position as a number that sorts like them; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(length + 8, np.uint8)]).astype(np.uint64)
    n, words = len(text) + length, np.zeros(len(text) + length, np.uint64)
    for i in range(8):
        words |= padded[i:n + i] << np.uint64(56 - 8 * i)
    return words


def _sort_directly(at: np.ndarray, words: np.ndarray, length: int) -> np.ndarray:
    """Positions sorted by the ``length`` bytes from each."""
    at = at[np.argsort(words[at], kind="stable")]
    head = np.r_[True, words[at[1:]] != words[at[:-1]], True][:len(at) + 1]
    for depth in range(8, length, 8):
        tied = np.flatnonzero(~(head[:-1] & head[1:]))
        if not len(tied):
            break
        group, key = np.cumsum(head[:-1])[tied], words[at[tied] + depth]
        order = np.lexsort((key, group))
        at[tied] = at[tied][order]
        key = key[order]
        head[tied[1:]] |= (key[1:] != key[:-1]) & (group[1:] == group[:-1])
    return at


def suffix_array(text: np.ndarray, length: int, words: np.ndarray | None = None) -> np.ndarray:
    """All positions of a byte array, sorted by at least ``length`` bytes from each."""
    if not len(text):
        return np.zeros(0, np.int64)
    words = _words(text, length) if words is None else words
    starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    follows = np.r_[text[starts[1:]], 0]
    smaller = np.repeat(text[starts] < follows, np.diff(np.r_[starts, len(text)]))
    sorted_ones = _sort_directly(np.flatnonzero(smaller), words, length)
    bounds = np.searchsorted(text[sorted_ones], np.arange(257))

    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([len(text) - 1]))  # its successor is empty
    result = []
    for byte in range(256):
        wave = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64)
        bucket = [wave]
        while len(wave):  # runs of the same byte are larger than what follows them
            before = wave[wave > 0] - 1
            wave = before[text[before] == byte]
            bucket.append(wave)
        bucket.append(sorted_ones[bounds[byte]:bounds[byte + 1]])
        bucket = np.concatenate(bucket)
        result.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        if len(before):
            first = text[before]
            before = before[np.argsort(first, kind="stable")]
            for part in np.split(before, np.flatnonzero(np.diff(text[before])) + 1):
                induced[text[part[0]]].append(part)
    return np.concatenate(result)


def repeated_starts(text: np.ndarray, length: int, valid: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """Marks the valid positions whose next ``length`` bytes also begin at another valid position of the same unit."""
    words = _words(text, length)
    order = suffix_array(text, length, words)
    same = np.arange(1, len(order))  # still equal to the one before
    for depth in [*range(0, length - 7, 8), *([length - 8] if length % 8 else [])]:
        same = same[words[order[same] + depth] == words[order[same - 1] + depth]]
    group = np.ones(len(order), np.int64)
    group[same] = 0
    group = np.cumsum(group)
    kept = valid[order]
    order, group = order[kept], group[kept]
    _, code, counts = np.unique(group * (int(unit.max(initial=0)) + 1) + unit[order], return_inverse=True, return_counts=True)
    marks = np.zeros(len(text), bool)
    marks[order[counts[code] > 1]] = True
    return marks
