"""A compressed full-text index over a sequence of symbols, searched in bulk."""

from __future__ import annotations

import numpy as np


class FmIndex:
    """Counts occurrences of short patterns in `symbols` (0 separates, others are above).

    The Burrows-Wheeler transform is held as a wavelet matrix: one packed bit
    per symbol and level, with a running count for every 64 bits. Suffixes are
    sorted by their first `depth` symbols only, which is exact for patterns
    shorter than that.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        symbols = np.append(symbols, 0)  # no match goes on past the end
        rank, sorted_by = symbols.astype(np.int64), 1
        while sorted_by < depth:
            behind = np.zeros_like(rank)
            behind[:-sorted_by] = rank[sorted_by:] + 1
            _, rank = np.unique(rank * (int(behind.max(initial=0)) + 1) + behind, return_inverse=True)
            sorted_by *= 2
        column = symbols[np.argsort(rank, kind="stable") - 1]
        kinds = int(symbols.max(initial=0)) + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=kinds))])
        self.shifts = range(max(1, (kinds - 1).bit_length()) - 1, -1, -1)
        self.levels = []
        for shift in self.shifts:
            ones = (column >> shift & 1).astype(bool)
            padded = np.zeros((len(ones) // 64 + 1) * 64, np.uint8)
            padded[:len(ones)] = ones
            words = np.packbits(padded, bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((words, before, len(ones) - int(ones.sum())))
            column = np.concatenate([column[~ones], column[ones]])
        every = np.arange(kinds)
        self.shift_to = self.first[:-1] - self._descend(every, np.zeros(kinds, np.int64))

    def _descend(self, symbols: np.ndarray, place: np.ndarray) -> np.ndarray:
        for shift, (words, before, zeros) in zip(self.shifts, self.levels):
            word = place >> 6
            below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(words[word] & below)
            place = np.where(symbols >> shift & 1, zeros + ones, place - ones)
        return place

    def repeated(self, symbols: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
        """Whether the `length` symbols before each of `ends` occur twice or more.

        Backward search: the range of suffixes that start with the match so far
        is narrowed by one more symbol to the left, for all places at once, and
        a place drops out when its match is unique.
        """
        alive, found = np.arange(len(ends)), np.zeros(len(ends), bool)
        last = symbols[ends - 1]
        low, high = self.first[last], self.first[last + 1]
        for step in range(2, length + 1):
            more = high - low > 1
            alive, low, high = alive[more], low[more], high[more]
            symbol = symbols[ends[alive] - step]
            both = self._descend(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
            low, high = both[:len(symbol)] + self.shift_to[symbol], both[len(symbol):] + self.shift_to[symbol]
        found[alive[high - low > 1]] = True
        return found
