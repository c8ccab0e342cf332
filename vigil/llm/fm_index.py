"""A compressed full-text index over words: backward search on wavelet-coded symbols."""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits in 64-bit words with a running count per word, so a rank costs two look-ups."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(-len(bits) % 64 + 64, bool)), bitorder="little")
        self.words = packed.view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int32)[:-1]]).astype(np.int32)
        self.zeros = len(bits) - int(np.count_nonzero(bits))

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FmIndex:
    """Finds where patterns of up to ``depth`` symbols occur in a text of symbols 0, 1, 2, ...

    Suffixes are sorted by their first ``depth`` symbols, which is all that
    patterns of that length need.
    """

    def __init__(self, text: np.ndarray, depth: int):
        rank, length = text.astype(np.int64), 1
        while length < depth:
            step = min(length, depth - length)
            ahead = np.concatenate([rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64)])
            rank = np.unique(rank * (len(text) + 2) + ahead, return_inverse=True)[1]
            length += step
        self.suffixes = np.argsort(rank, kind="stable")
        symbols = text[self.suffixes - 1]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels, self.firsts = [], np.zeros(int(text.max()) + 1, np.int64)
        codes = np.arange(len(self.firsts))
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = symbols >> bit & 1 == 1
            vector = BitVector(ones)
            self.levels.append((bit, vector))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
            self.firsts = self._down(vector, codes >> bit & 1 == 1, self.firsts)

    @staticmethod
    def _down(vector: BitVector, ones: np.ndarray, at: np.ndarray) -> np.ndarray:
        rank = vector.rank(at)
        return np.where(ones, vector.zeros + rank, at - rank)

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges of patterns with one more symbol in front."""
        n, both = len(low), np.concatenate([low, high])
        for bit, vector in self.levels:
            ones = symbol >> bit & 1 == 1
            both = self._down(vector, np.concatenate([ones, ones]), both)
        base = self.starts[symbol] - self.firsts[symbol]
        return both[:n] + base, both[n:] + base

    def match(self, text: np.ndarray, ends: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matching statistics of ``text`` up to ``depth``: for each end (exclusive), how many
        symbols before it occur together in the index, and their suffix range."""
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(self.suffixes))
        matched, open_ = np.zeros(len(ends), np.int64), np.arange(len(ends))
        for step in range(1, depth + 1):
            open_ = open_[ends[open_] >= step]
            symbol = text[ends[open_] - step]
            if step == 1:
                a, b = self.starts[symbol], self.starts[symbol + 1]
            else:
                a, b = self.extend(low[open_], high[open_], symbol)
            found = b > a
            open_ = open_[found]
            low[open_], high[open_], matched[open_] = a[found], b[found], step
        return matched, low, high
