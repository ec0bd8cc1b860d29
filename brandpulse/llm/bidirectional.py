"""A bidirectional FM-index over distinct words, and searches that allow one error.

The words are laid out in a ring, each behind a delimiter. A match is kept as
its range of ranks among the suffixes of the ring and as the range of the same
match, read backwards, among those of the reversed ring; so it can grow at
either end, by a symbol that is given or by every symbol that occurs there.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from brandpulse.llm.fm_index import WaveletMatrix


class Matches(NamedTuple):
    """The word searched for, first ranks in the ring and in the reversed ring, and number of occurrences."""

    query: np.ndarray
    ahead: np.ndarray
    back: np.ndarray
    size: np.ndarray

    def of(self, chosen: np.ndarray) -> Matches:
        return Matches(*(x[chosen] for x in self))


def merged(parts: list[Matches]) -> Matches:
    return Matches(*(np.concatenate(x) for x in zip(*parts)))


def ring_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all rotations of a ring in their order, by prefix doubling."""
    rank, step = np.unique(symbols, return_inverse=True)[1], 1
    while rank.max() + 1 < len(rank):
        rank = np.unique(rank * len(rank) + np.roll(rank, -step), return_inverse=True)[1]
        step *= 2
    order = np.empty(len(rank), np.int64)
    order[rank] = np.arange(len(rank))
    return order


class Steps(WaveletMatrix):
    """Finds which symbols stand before the suffixes of a range, and where the suffixes with them begin."""

    def __init__(self, ring: np.ndarray, largest: int):
        super().__init__(ring[ring_order(ring) - 1], largest)
        self.first = np.searchsorted(np.sort(ring), np.arange(largest + 1))
        every = np.arange(largest + 1)
        self.base = self._down(np.zeros(len(every), np.int64), np.zeros(len(every), np.int64), every)[0]

    def _ones(self, k: int, at: np.ndarray) -> np.ndarray:
        packed, before, _ = self.levels[k]
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def _down(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, ...]:
        smaller = np.zeros(len(low), np.int64)
        for k in range(self.depth):
            one = (symbol >> (self.depth - 1 - k)) & 1 > 0
            a, b, zeros = self._ones(k, low), self._ones(k, high), self.levels[k][2]
            smaller += np.where(one, (high - b) - (low - a), 0)
            low, high = np.where(one, zeros + a, low - a), np.where(one, zeros + b, high - b)
        return low, high - low, smaller

    def with_symbol(self, low: np.ndarray, size: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, ...]:
        """First rank and number of the suffixes with the symbol in front, and how many have a smaller one."""
        low, size, smaller = self._down(low, low + size, symbol)
        return self.first[symbol] + low - self.base[symbol], size, smaller

    def with_any(self, low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """The same for every symbol that occurs: range, symbol, first rank, number, smaller ones."""
        high, owner = low + size, np.arange(len(low))
        symbol = smaller = np.zeros(len(low), np.int64)
        for k in range(self.depth):
            a, b, zeros = self._ones(k, low), self._ones(k, high), self.levels[k][2]
            none, some = (high - b) > (low - a), b > a
            smaller = np.concatenate([smaller[none], (smaller + (high - b) - (low - a))[some]])
            low, high = (np.concatenate([(x - y)[none], (zeros + y)[some]]) for x, y in ((low, a), (high, b)))
            symbol = np.concatenate([symbol[none] * 2, symbol[some] * 2 + 1])
            owner = np.concatenate([owner[none], owner[some]])
        return owner, symbol, self.first[symbol] + low - self.base[symbol], high - low, smaller


class WordIndex:
    """Finds the words that differ from a given one by one inserted, deleted or replaced character."""

    def __init__(self, words: list[str]):
        """`words` are distinct, in code-point order and without the character 0, which delimits them."""
        ring = np.frombuffer("".join(f"\0{word}" for word in words).encode("utf-32-le"), "<u4")
        self.alphabet, ring = np.unique(ring, return_inverse=True)
        largest = len(self.alphabet)  # one more than any symbol, for characters that no word has
        self.ahead, self.back = Steps(ring, largest), Steps(ring[::-1], largest)
        self.size = len(ring)

    def _grow(self, found: Matches, symbol: np.ndarray, right: bool) -> Matches:
        """The matches followed, or preceded, by a symbol each."""
        tree, near, far = (self.back, found.back, found.ahead) if right else (self.ahead, found.ahead, found.back)
        near, size, smaller = tree.with_symbol(near, found.size, symbol)
        far = far + smaller
        return Matches(found.query, *((far, near) if right else (near, far)), size).of(size > 0)

    def _branch(self, found: Matches, right: bool) -> tuple[Matches, np.ndarray]:
        """The matches followed, or preceded, by each symbol that occurs there but the delimiter."""
        tree, near, far = (self.back, found.back, found.ahead) if right else (self.ahead, found.ahead, found.back)
        owner, symbol, near, size, smaller = tree.with_any(near, found.size)
        far = far[owner] + smaller
        grown = Matches(found.query[owner], *((far, near) if right else (near, far)), size)
        return grown.of(symbol > 0), symbol[symbol > 0]

    def near(self, words: list[str], right: bool) -> tuple[np.ndarray, np.ndarray]:
        """Places of the given words and of the indexed ones near them that agree in one half.

        The half is the first one, of `len(word) // 2` characters, if `right`, and
        else the rest; from it the match grows to the other end with one error.
        """
        sizes = np.array([len(word) for word in words])
        exact = sizes // 2 if right else sizes - sizes // 2
        text = np.frombuffer("".join(words if right else [w[::-1] for w in words]).encode("utf-32-le"), "<u4")
        place = np.searchsorted(self.alphabet, text)
        known = self.alphabet[np.minimum(place, len(self.alphabet) - 1)] == text
        symbols = np.append(np.where(known, place, len(self.alphabet)), 0)
        first = np.cumsum(sizes) - sizes
        # Behind its last character each word has the delimiter.
        at = lambda query, k: np.where(k < sizes[query], symbols[first[query] + np.minimum(k, sizes[query])], 0)

        every = np.arange(len(words))
        whole = Matches(every, every * 0, every * 0, every * 0 + self.size)
        clean = self._grow(whole, every * 0, right)
        wrong, found = whole.of(every[:0]), []
        for k in range(int(sizes.max(initial=-1)) + 1):
            # The next character, or a false one in its place, one too many, or none at all.
            here = clean.of(k >= exact[clean.query])
            ends = k == sizes[here.query]
            other, symbol = self._branch(here, right)
            false = symbol != at(other.query, k)
            other, changed = other.of(false), (k < sizes[other.query])[false]
            skipped = ~ends & (at(here.query, k) != at(here.query, k + 1))
            ready = merged([wrong, other])
            grown = self._grow(ready, at(ready.query, k), right)
            done = k == sizes[grown.query]
            found.append(grown.of(done))
            wrong = merged([grown.of(~done), other.of(changed), here.of(skipped)])
            clean = clean.of(k < sizes[clean.query])
            clean = self._grow(clean, at(clean.query, k), right)
        ended = merged(found) if found else wrong
        # Suffixes that begin with the delimiter come first, in the order of their words.
        pairs = np.unique(ended.query * self.size + ended.ahead)
        return pairs // self.size, pairs % self.size
