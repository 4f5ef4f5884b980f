"""A compressed full-text index over sequences of numbers, searched backwards.

The index keeps the Burrows-Wheeler transform of a text in a wavelet tree: one packed row
of bits for each binary digit of the symbols, with counts of ones in between.  All patterns
are searched at once, symbol by symbol from their ends.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in lexical order, by prefix doubling."""
    rank, reach = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1, 1
    while True:
        later = np.zeros_like(rank)
        later[: max(0, len(rank) - reach)] = rank[reach:]
        key = rank << 32 | later
        order = np.argsort(key)
        new = np.r_[True, key[order][1:] != key[order][:-1]]
        rank[order] = np.cumsum(new)
        if new.all():
            return order
        reach *= 2


class WaveletTree:
    """Symbols of a sequence, ready to be counted up to any place."""

    def __init__(self, symbols: np.ndarray, digits: int):
        self.levels = []
        for digit in reversed(range(digits)):
            bits = (symbols >> digit & 1).astype(bool)
            packed = np.packbits(np.r_[bits, np.zeros(64 + -len(bits) % 64, dtype=bool)], bitorder="little").view("<u8")
            ones = np.r_[0, np.cumsum(np.bitwise_count(packed).astype(np.int64))]
            zeros = len(bits) - int(bits.sum())
            self.levels.append((digit, packed, ones, zeros))
            symbols = np.r_[symbols[~bits], symbols[bits]]

    def count(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end, plus where the symbol's block begins."""
        for digit, packed, ones, zeros in self.levels:
            word = ends >> 6
            mask = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
            before = ones[word] + np.bitwise_count(packed[word] & mask)
            ends = np.where(symbols >> digit & 1, zeros + before, ends - before)
        return ends


class FMIndex:
    """Index of a text of whole numbers above 0; a 0 ends each piece of it."""

    def __init__(self, text: np.ndarray):
        self.alphabet, symbols = np.unique(text, return_inverse=True)
        self.suffixes = suffix_array(symbols)
        digits = max(1, int(len(self.alphabet) - 1).bit_length())
        self.tree = WaveletTree(symbols[self.suffixes - 1], digits)
        none = np.zeros(len(self.alphabet), dtype=np.int64)
        self.begins = self.tree.count(np.arange(len(self.alphabet)), none)
        self.first = np.searchsorted(symbols[self.suffixes], np.arange(len(self.alphabet)))

    def search(self, patterns: np.ndarray, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Interval of suffixes that begin with each row of ``patterns``; all of its numbers must be in the text.

        A pattern that occurs fewer than ``least`` times has an empty interval; its search
        stops as soon as that is clear.
        """
        low = np.zeros(len(patterns), dtype=np.int64)
        high = np.full(len(patterns), len(self.suffixes), dtype=np.int64)
        going = np.arange(len(patterns))
        for column in patterns.T[::-1]:
            symbols = np.searchsorted(self.alphabet, column[going])
            shift = self.first[symbols] - self.begins[symbols]
            low[going] = self.tree.count(symbols, low[going]) + shift
            high[going] = self.tree.count(symbols, high[going]) + shift
            often = high[going] - low[going] >= least
            high[going[~often]] = low[going[~often]]
            going = going[often]
        return low, high
