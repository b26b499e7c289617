"""SimHash fingerprints of texts over word shingles."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import xxhash

_LANES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64).reshape(8, 1, 1)


def shingle_hashes(text: bytes, size: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``size`` words, A-Z in lower case and joined by single spaces,
    repeats included; of all words together when there are fewer."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    if len(words) <= size:
        return np.array([xxhash.xxh64_intdigest(joined, seed)], np.uint64)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[: len(words) - size]]
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a : b - 1], seed) for a, b in zip(starts, ends[size - 1 :])], np.uint64)


def simhash(hashes: np.ndarray) -> int:
    """64-bit majority fingerprint: a bit is set when more than half of the hashes have it.
    No hashes give zero."""
    n = len(hashes)
    if not n:
        return 0
    ones = np.zeros((8, 8), np.int64)  # by bit of a byte, by byte
    for at in range(0, n, 255 * 64):
        part = hashes[at : at + 255 * 64]
        rows = np.zeros((-(-len(part) // 255), 255), np.uint64)  # a byte lane counts to 255 at most
        rows.reshape(-1)[: len(part)] = part
        lanes = ((rows >> _SHIFTS) & _LANES).sum(axis=2)
        ones += lanes.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones.T > n, axis=1, bitorder="little").tobytes(), "little")
