"""Suffix arrays and FM-indexes over sequences of small integers, with all queries answered at once."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; a suffix sorts before its own extensions."""
    n = len(symbols)
    _, rank = np.unique(symbols, return_inverse=True)
    rank, width = rank.astype(np.int64), 1
    while True:
        following = np.zeros(n, np.int64)
        following[: max(0, n - width)] = rank[width:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        key = key[order]
        ranks = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]])) if n else key
        rank[order] = ranks
        width *= 2
        if not n or ranks[-1] == n - 1 or width >= 2 * n:
            return order


class Wavelets:
    """How often a symbol occurs before a position, in one step for each bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.ones, self.zeros = [], []
        for bit in range(self.bits - 1, -1, -1):
            has = (symbols >> bit) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(has)]))
            self.zeros.append(len(has) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[has == 0], symbols[has == 1]])

    def rank(self, symbol: np.ndarray, before: np.ndarray) -> np.ndarray:
        low, high = np.zeros_like(before), before
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            has = (symbol >> (self.bits - 1 - level)) & 1 == 1
            low = np.where(has, zeros + ones[low], low - ones[low])
            high = np.where(has, zeros + ones[high], high - ones[high])
        return high - low


class FMIndex:
    """Finds phrases in a sequence of symbols from 1 up, by backward search and sampled suffix positions."""

    SAMPLE = 8

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int64)
        order = suffix_array(text)
        self.last = text[order - 1]
        self.ranks = Wavelets(self.last)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.sampled = np.where(order % self.SAMPLE == 0, order, -1)

    def _step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        return self.before[symbol] + self.ranks.rank(symbol, row)

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of every phrase, as (phrase, position); phrases are rows whose first ``lengths`` symbols count."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last))
        known = len(self.before) - 1
        for back in range(1, int(lengths.max(initial=0)) + 1):
            open_ = np.flatnonzero((lengths >= back) & (low < high))
            symbol = phrases[open_, lengths[open_] - back]
            high[open_[symbol >= known]] = 0
            open_, symbol = open_[symbol < known], symbol[symbol < known]
            low[open_], high[open_] = self._step(symbol, low[open_]), self._step(symbol, high[open_])
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), count)
        row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        steps = np.zeros(len(row), np.int64)
        while len(away := np.flatnonzero(self.sampled[row] < 0)):
            row[away] = self._step(self.last[row[away]], row[away])
            steps[away] += 1
        return phrase, self.sampled[row] + steps
