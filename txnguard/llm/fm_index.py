"""A full-text index over word numbers: backward search on a wavelet matrix, positions from samples."""

from __future__ import annotations

import numpy as np

SEPARATOR = 0
SAMPLE_EVERY = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the compared length; every separator differs from all others."""
    n = len(text)
    apart = text == SEPARATOR
    rank = np.where(apart, np.cumsum(apart), text.astype(np.int64) + n)
    step = 0
    while True:
        order = np.argsort(rank, kind="stable")
        ordered = rank[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if rank[order[-1]] == n - 1:
            return order
        step = max(1, 2 * step)
        after = np.zeros(n, np.int64)
        after[:-step] = rank[step:] + 1
        rank = rank * (n + 1) + after


class FMIndex:
    """Index of one text of word numbers, in which ``SEPARATOR`` ends each stretch."""

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        self.n = len(text)
        self.before = np.where(order > 0, text[order - 1], SEPARATOR)  # Burrows-Wheeler transform
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        symbols = self.before
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (symbols >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), self.n - int(ones.sum())))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])
        # Positions are kept for some suffixes; those that begin a stretch are, so no walk leaves its stretch.
        self.sampled = (order % SAMPLE_EVERY == 0) | (self.before == SEPARATOR)
        self.sample_place = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """First row of ``symbol``'s suffixes plus its count before ``row``."""
        start, at = np.zeros_like(row), row
        for bit, ones, zeros in self.levels:
            high = (symbol >> bit) & 1 == 1
            at = np.where(high, zeros + ones[at], at - ones[at])
            start = np.where(high, zeros + ones[start], start - ones[start])
        return self.smaller[symbol] + at - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence of phrases of one length (a row each)."""
        alive = np.flatnonzero((phrases < len(self.smaller) - 1).all(axis=1))
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), self.n, np.int64)
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[alive, column]
            low, high = self._step(symbol, low), self._step(symbol, high)
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
        counts = high - low
        rows = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        return np.repeat(alive, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: walk back to a sampled one."""
        positions, walking, row, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), rows, 0
        while len(walking):
            done = self.sampled[row]
            positions[walking[done]] = self.samples[self.sample_place[row[done]]] + steps
            walking, row = walking[~done], row[~done]
            row = self._step(self.before[row], row)
            steps += 1
        return positions
