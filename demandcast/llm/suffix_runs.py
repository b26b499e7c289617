"""Sorted runs of suffixes that remember common prefixes.

A run is front-coded: each string is stored as the length it shares with the one before it and
the rest. Runs are merged with a loser tree whose players carry the length they share with the
last winner, so bytes known to be equal are never compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, ``known`` bytes of which needn't be looked at."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (differ.bit_length() + 7) // 8


def front_code(strings: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Shared lengths and full lengths (as 16-bit integers) and the rests of sorted strings."""
    shared, rests, last = [], [], b""
    for s in strings:
        shared.append(n := common_prefix(last, s))
        rests.append(s[n:])
        last = s
    return np.array(shared, "<u2").tobytes(), np.array([len(s) for s in strings], "<u2").tobytes(), b"".join(rests)


def decode_run(shared: bytes, lengths: bytes, rests: bytes) -> Iterator[tuple[bytes, int]]:
    """Strings of a run, each with the length shared with the one before."""
    last, at = b"", 0
    for n, length in zip(np.frombuffer(shared, "<u2").tolist(), np.frombuffer(lengths, "<u2").tolist()):
        last = last[:n] + rests[at : at + length - n]
        at += length - n
        yield last, n


class LoserTree:
    """Merges runs of (string, length shared with the string before it in the run)."""

    def __init__(self, runs: list[Iterator[tuple[bytes, int]]]):
        self.runs, self.k = runs, len(runs)
        self.heads: list[bytes | None] = [None] * self.k
        self.shared = [0] * self.k
        self.losers = [0] * self.k
        for run in range(self.k):
            self._advance(run)
            self.shared[run] = 0
        self.winner = self._first(1) if self.k else 0

    def _advance(self, run: int) -> None:
        self.heads[run], self.shared[run] = next(self.runs[run], (None, -1))

    def _first(self, node: int) -> int:
        if node >= self.k:
            return node - self.k
        winner, self.losers[node] = self._play(self._first(2 * node), self._first(2 * node + 1))
        return winner

    def _play(self, a: int, b: int) -> tuple[int, int]:
        """Winner and loser. Whoever shares more with the last winner is smaller; only equals
        are compared, from where their knowledge ends."""
        shared_a, shared_b = self.shared[a], self.shared[b]
        x, y = self.heads[a], self.heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared_a != shared_b:
            return (a, b) if shared_a > shared_b else (b, a)
        n = common_prefix(x, y, shared_a)
        if (x[n : n + 1], a) <= (y[n : n + 1], b):
            self.shared[b] = n
            return a, b
        self.shared[a] = n
        return b, a

    def __iter__(self) -> Iterator[tuple[bytes, int, int]]:
        """Strings in order, the length shared with the one before, and the run they come from."""
        while self.k and self.heads[self.winner] is not None:
            run = self.winner
            yield self.heads[run], self.shared[run], run
            self._advance(run)
            node = (run + self.k) // 2
            while node:
                run, self.losers[node] = self._play(run, self.losers[node])
                node //= 2
            self.winner = run
