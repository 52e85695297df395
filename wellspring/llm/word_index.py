"""A compressed full-text index over word sequences, searched backwards for many patterns at once."""

from __future__ import annotations

import numpy as np

ONE, SIX, LOW_SIX = np.uint64(1), np.int64(6), np.int64(63)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` in the order of their first ``depth`` symbols or more.

    Each round ranks the suffixes by as many neighbouring ranks of the round before as fit into 62 bits.
    """
    rank, span = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while span < depth and rank.max(initial=0) + 1 < len(rank):
        bits = int(rank.max() + 1).bit_length()
        padded = np.zeros(len(rank) + 62 // bits * span, np.int64)  # nothing follows the last suffixes, so they come first
        padded[: len(rank)] = rank + 1
        key = padded[: len(rank)].copy()
        for i in range(1, 62 // bits):
            key = (key << bits) | padded[i * span : i * span + len(rank)]
        rank = np.unique(key, return_inverse=True)[1]
        span *= 62 // bits
    return np.argsort(rank, kind="stable")


class BitRanks:
    """A bitmap that tells how many of its first i bits are set."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    def __call__(self, i: np.ndarray) -> np.ndarray:
        word = i >> SIX
        inside = self.words[word] & ((ONE << (i & LOW_SIX).astype(np.uint64)) - ONE)
        return self.before[word] + np.bitwise_count(inside)


class WordIndex:
    """FM-index: the Burrows-Wheeler transform of a text, held in a wavelet tree of one bitmap per level.

    Symbols are integers from 0. An interval (low, high) stands for the ``high - low`` places where a pattern
    occurs. It is right for patterns of up to ``depth`` symbols.
    """

    def __init__(self, text: np.ndarray, depth: int):
        order = suffix_order(text, depth)
        symbols = text[order - 1]  # before each suffix; the first one follows the last symbol
        count = np.bincount(text)
        self.size = len(text)
        self.levels = []
        for shift in range(max(1, int(text.max(initial=0)).bit_length()) - 1, -1, -1):
            bits = (symbols >> shift) & 1
            ones = BitRanks(bits)
            self.levels.append((shift, len(bits) - int(bits.sum()), ones))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])
        alphabet = np.arange(len(count))
        self.first = np.cumsum(count) - count - self._down(alphabet, np.zeros_like(alphabet))

    def _down(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        """Where the first ``i`` symbols end, among those equal to ``symbol``, on the lowest level of the tree."""
        for shift, zeros, ones in self.levels:
            before = ones(i)
            i = np.where((symbol >> shift) & 1, zeros + before, i - before)
        return i

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the patterns with ``symbol`` put before them."""
        found = self.first[symbol] + self._down(symbol, np.stack([low, high]))
        return found[0], found[1]

    def matching_starts(self, text: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How far each ``text[begin:end]`` can be followed back from its end while it occurs twice or more."""
        start = end.copy()
        active = np.flatnonzero(start > begin)
        low, high = np.zeros(len(active), np.int64), np.full(len(active), self.size, np.int64)
        while len(active):
            low, high = self.extend(text[start[active] - 1], low, high)
            again = high - low > 1
            active, low, high = active[again], low[again], high[again]
            start[active] -= 1
            more = start[active] > begin[active]
            active, low, high = active[more], low[more], high[more]
        return start


def repeated_spans(text: np.ndarray, begin: np.ndarray, end: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(part, start, end) of stretches covering every ``size``-symbol window of the parts that occurs twice in ``text``.

    Parts are ``text[begin:end]``, each at least ``size`` long, and are streamed through an index of the whole text.
    The longest match that ends at a place settles several windows: all inside it recur, and all that
    hold it with one more symbol do not. So the windows still open are halved until none is left.
    """
    index = WordIndex(text, int((end - begin).max(initial=1)))
    part, low, high = np.arange(len(begin)), begin + size, end.copy()  # ends of the open windows
    found: list[tuple[np.ndarray, ...]] = []
    turn = 0
    while len(part):
        at = (high, low, (low + high) // 2)[min(turn, 2)]
        start = index.matching_starts(text, begin[part], at)
        hit = at - start >= size
        found.append((part[hit], start[hit], at[hit]))
        below = np.where(hit, start + size - 1, at - 1)
        above = np.where(hit, at + 1, start + size)
        part, low, high = np.r_[part, part], np.r_[low, above], np.r_[below, high]
        open_ = low <= high
        part, low, high = part[open_], low[open_], high[open_]
        turn += 1
    return tuple(np.concatenate([f[i] for f in found] or [np.empty(0, np.int64)]) for i in range(3))
