"""An FM-index over runs of word numbers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

#: Every so many places of the text have their position stored.
SAMPLE = 8


def suffix_order(ranks: np.ndarray) -> np.ndarray:
    """Start of every suffix, in sorted order, by doubling the compared length each round."""
    n, step = len(ranks), 1
    ranks = np.unique(ranks, return_inverse=True)[1].astype(np.int64)
    while True:
        after = np.zeros(n, np.int64)
        after[: max(n - step, 0)] = ranks[step:] + 1
        keys = ranks * (n + 1) + after
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        ranks[order] = np.cumsum(np.r_[False, keys[1:] != keys[:-1]])
        if n == 0 or ranks[order[-1]] == n - 1:
            return order
        step *= 2


class WaveletRanks:
    """How often a symbol occurs before a place, one bit of the symbol at a time."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1 == 1
            self.levels.append((bit, np.r_[0, np.cumsum(~ones)].astype(np.int32)))
            symbols = np.r_[symbols[~ones], symbols[ones]]

    def descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, zeros in self.levels:
            before = zeros[at]
            at = np.where((symbol >> bit) & 1 == 1, zeros[-1] + at - before, before)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.descend(symbol, at) - self.descend(symbol, np.zeros_like(at))


class FmIndex:
    """Index of a text of word numbers from 1; a 0 ends each run, and no phrase reaches across it."""

    def __init__(self, text: np.ndarray, words: int):
        breaks = text == 0
        # Each break differs from all others, so equal runs are told apart at their ends.
        ranks = np.where(breaks, np.cumsum(breaks), text.astype(np.int64) + len(text) + 1)
        order = suffix_order(ranks)
        self.before = text[order - 1]  # the word before each suffix, in suffix order
        self.ranks = WaveletRanks(self.before, int(words).bit_length())
        self.starts = np.r_[0, np.cumsum(np.bincount(text, minlength=words + 1))]
        starts_run = np.r_[True, breaks[:-1]]
        self.sampled = (order % SAMPLE == 0) | starts_run[order]
        self.positions = np.where(self.sampled, order, -1)

    def step(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.starts[word] + self.ranks.rank(word, at)

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and text position of every occurrence.

        ``phrases`` holds one phrase in each row, filled up with zeros at its end.
        """
        active = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before), np.int64)
        found = []
        for back in range(1, phrases.shape[1] + 1):
            word = phrases[active, lengths[active] - back]
            low, high = self.step(word, low), self.step(word, high)
            there = low < high
            active, low, high = active[there], low[there], high[there]
            whole = lengths[active] == back
            found.append((active[whole], low[whole], high[whole]))
            active, low, high = active[~whole], low[~whole], high[~whole]
        phrase, low, high = (np.concatenate(x) for x in zip(*found))
        counts = high - low
        phrase = np.repeat(phrase, counts)
        row = np.repeat(low - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(len(phrase))
        return phrase, self._locate(row)

    def _locate(self, row: np.ndarray) -> np.ndarray:
        """Text position of suffixes: walk back to a sampled one and count the steps."""
        steps = np.zeros(len(row), np.int64)
        todo = np.flatnonzero(~self.sampled[row])
        while len(todo):
            at = row[todo]
            row[todo] = self.step(self.before[at], at)
            steps[todo] += 1
            todo = todo[~self.sampled[row[todo]]]
        return self.positions[row] + steps
