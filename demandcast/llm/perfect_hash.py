"""A minimal perfect hash over integer keys.

Keys are hashed to a bit table a little larger than their number. Those alone in their place
stay; the others go on to a next, smaller table. A key's number is the count of set bits
before its own. The function takes about four bits a key and stores no keys, so callers keep
a fingerprint of each to recognise strangers.
"""

from __future__ import annotations

import numpy as np

_SPACE = 1.5


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit finalizer with good avalanche."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers ``n`` distinct keys 0 to n - 1. ``words``, ``ranks`` and ``levels`` are its whole state."""

    def __init__(self, words: np.ndarray, levels: np.ndarray):
        self.words, self.levels = words, levels
        counts = np.bitwise_count(words).astype(np.int64)
        self.ranks = np.cumsum(counts) - counts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        tables, sizes = [], []
        while len(keys):
            size = -(-int(len(keys) * _SPACE + 1) // 64) * 64
            place = (mix(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            tables.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~alone[place]]
        return cls(np.concatenate(tables) if tables else np.zeros(0, "<u8"), np.array(sizes, np.int64))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the keys; -1, or any number, for keys that weren't there when it was built."""
        found = np.full(len(keys), -1, np.int64)
        open_, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.levels.tolist()):
            place = base + (mix(keys[open_], level) % np.uint64(size)).astype(np.int64)
            word, bit = place >> 6, (place & 63).astype(np.uint64)
            hit = (self.words[word] >> bit) & np.uint64(1) == 1
            below = self.words[word[hit]] & ((np.uint64(1) << bit[hit]) - np.uint64(1))
            found[open_[hit]] = self.ranks[word[hit]] + np.bitwise_count(below)
            open_, base = open_[~hit], base + size
        return found
