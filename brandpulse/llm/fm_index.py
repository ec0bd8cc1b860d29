"""A compressed full-text index: wavelet matrix, backward search and weights."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Counts how often a symbol occurs before a position, with one packed bit a level and symbol."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.depth = max(1, largest.bit_length())
        self.levels = []
        for k in range(self.depth - 1, -1, -1):
            bits = (symbols >> k) & 1
            packed = np.packbits(bits.astype(bool), bitorder="little")
            packed = np.concatenate([packed, np.zeros(8 + -len(packed) % 8, np.uint8)]).view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((packed, before, len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol among the first `at` positions."""
        low = np.zeros(len(at), np.int64)
        for k, (packed, before, zeros) in enumerate(self.levels):
            one = ((symbol >> (self.depth - 1 - k)) & 1).astype(bool)
            low, at = (self._map(x, one, packed, before, zeros) for x in (low, at))
        return at - low

    @staticmethod
    def _map(at, one, packed, before, zeros):
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        ones = before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << bit) - np.uint64(1)))
        return np.where(one, zeros + ones, at - ones)


class FMIndex:
    """Finds patterns of up to `depth` symbols in chains of symbols.

    `following` gives the position of the symbol after each one, or -1 at the
    end of a chain. `weights` say how often each position counts. Symbols are
    below `alphabet`.
    """

    def __init__(self, symbols: np.ndarray, following: np.ndarray, weights: np.ndarray, depth: int, alphabet: int):
        size = len(symbols)
        jump = np.append(following, -1)
        last, rank = np.full(size + 1, -1), np.append(symbols, -1)
        # Order the suffixes by their first `depth` symbols: from the last symbol to the first.
        order = np.argsort(symbols, kind="stable")
        for _ in range(depth - 1):
            keys = symbols * (max(size, alphabet) + 2) + rank[jump[:-1]] + 1
            order = np.argsort(keys, kind="stable")
            ranked = keys[order]
            rank = last.copy()
            rank[order] = np.cumsum(np.concatenate([[0], ranked[1:] != ranked[:-1]]))
        before = np.full(size + 1, -1)
        before[jump[:-1]] = np.arange(size)
        previous = before[order]
        # Symbol 0 stands for the start of a chain.
        self.tree = WaveletMatrix(np.where(previous >= 0, symbols[previous] + 1, 0), alphabet)
        self.first = np.searchsorted(symbols[order], np.arange(alphabet + 1))
        # Chains that end in a symbol come first among the suffixes that start with it.
        self.after_ends = self.first[:-1] + np.bincount(symbols[following < 0], minlength=alphabet)
        self.weights = np.concatenate([[0], np.cumsum(weights[order])])

    def count(self, patterns: np.ndarray) -> np.ndarray:
        """Total weight of the occurrences of each pattern, a row of symbols, by backward search."""
        low, high = self.first[patterns[:, -1]], self.first[patterns[:, -1] + 1]
        live = np.flatnonzero(high > low)
        for k in range(patterns.shape[1] - 2, -1, -1):
            symbol = patterns[live, k]
            low[live], high[live] = (self.after_ends[symbol] + self.tree.rank(symbol + 1, x[live]) for x in (low, high))
            live = live[high[live] > low[live]]
        return np.where(high > low, self.weights[high] - self.weights[low], 0)
