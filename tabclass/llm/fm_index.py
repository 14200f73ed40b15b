"""A full-text index of word numbers: backward search, locate by sampled positions.

The text is an array of small non-negative integers in which 0 separates passages.
Its Burrows-Wheeler transform is kept as a wavelet matrix: one bit array per binary
digit of the symbols, with running counts. A phrase is found by stepping through it
from its last word to its first; each step narrows a range of suffixes by two rank
lookups. All phrases take each step together, as array operations.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starting positions of all suffixes in sorted order; each 0 sorts by its place and ends comparison.

    Prefix doubling: the order by 2k words follows from the order by k words, so the
    number of sorts is the logarithm of the longest repeated passage.
    """
    size = len(text)
    separators = text == 0
    ranks = text.astype(np.int64) + int(separators.sum())
    ranks[separators] = np.arange(int(separators.sum()))
    order = np.argsort(ranks, kind="stable")
    step = 1
    while True:
        later = np.zeros(size, np.int64)
        later[:-step or None] = ranks[step:] + 1 if step < size else 0
        key = ranks * (size + int(text.max(initial=0)) + 2) + later
        order = np.argsort(key, kind="stable")
        fresh = np.empty(size, np.int64)
        fresh[order] = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
        ranks = fresh
        step *= 2
        if size == 0 or ranks[order[-1]] == size - 1 or step >= size:
            return order


class WaveletMatrix:
    """Rank and access over an array of integers below ``2**digits``."""

    def __init__(self, symbols: np.ndarray, digits: int):
        self.levels: list[tuple[np.ndarray, int]] = []
        self.digits = digits
        for digit in reversed(range(digits)):
            bits = (symbols >> digit) & 1
            ones = np.concatenate([[0], np.cumsum(bits)]).astype(np.int32)
            self.levels.append((ones, len(symbols) - int(ones[-1])))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each end."""
        start, end = np.zeros_like(end), end.copy()
        for level, (ones, zeros) in enumerate(self.levels):
            one = (symbol >> (self.digits - 1 - level)) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start

    def access(self, at: np.ndarray) -> np.ndarray:
        """The symbols at the given places."""
        symbol, at = np.zeros_like(at), at.copy()
        for ones, zeros in self.levels:
            one = ones[at + 1] > ones[at]
            symbol = symbol * 2 + one
            at = np.where(one, zeros + ones[at], at - ones[at])
        return symbol


class FmIndex:
    """Index of one shard's passages."""

    def __init__(self, text: np.ndarray):
        self.size = len(text)
        order = suffix_order(text)
        highest = int(text.max(initial=0))
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=highest + 1))])
        self.transform = WaveletMatrix(text[order - 1].astype(np.int64), max(1, highest.bit_length()))
        self.highest = highest
        # The first word of a passage is always sampled: walking back stops there.
        sampled = (order % SAMPLE_EVERY == 0) | (text[order - 1] == 0)
        self.sampled = np.concatenate([[0], np.cumsum(sampled)])
        self.positions = order[sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase.

        ``phrases`` has one phrase per row, aligned to the right; words must be above 0.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size, np.int64)
        for step in range(phrases.shape[1]):
            word = phrases[:, phrases.shape[1] - 1 - step]
            high = np.where((word > self.highest) & (step < lengths), low, high)
            active = np.flatnonzero((step < lengths) & (low < high))
            if len(active) == 0:
                break
            own = word[active]
            low[active] = self.before[own] + self.transform.rank(own, low[active])
            high[active] = self.before[own] + self.transform.rank(own, high[active])
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Positions in the text of suffixes given by their place in sorted order.

        Walks back through the text until a place with a sampled position.
        """
        result, steps = np.zeros(len(suffixes), np.int64), 0
        open_ones, at = np.arange(len(suffixes)), suffixes.copy()
        while len(open_ones):
            known = self.sampled[at + 1] > self.sampled[at]
            result[open_ones[known]] = self.positions[self.sampled[at[known]]] + steps
            open_ones, at, steps = open_ones[~known], at[~known], steps + 1
            word = self.transform.access(at)
            at = self.before[word] + self.transform.rank(word, at)
        return result
