"""Word shingles of whole texts as 64-bit hashes, and the sketches built from them."""

from __future__ import annotations

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)
SHIFT_29, SHIFT_32 = np.uint64(29), np.uint64(32)


class WordHashes(dict):
    """Hash of each word, computed once per task; the memory it holds is bounded."""

    LIMIT = 250_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> SHIFT_32)) * MIX
    return x ^ (x >> SHIFT_29)


def shingle_set(text: bytes, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the ``words``-word shingles of a UTF-8 text.

    Words are runs of characters other than space and the ASCII controls tab to
    carriage return, with A-Z lower-cased. A text of fewer words is one shingle;
    a text without words has none.
    """
    found = text.lower().split()  # on bytes both touch ASCII only
    if not found:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    width = min(words, len(h))
    n = len(h) - width + 1
    out = h[:n].copy()
    for i in range(1, width):
        out = mixed(out) + h[i : i + n]
    return np.unique(mixed(out + np.uint64(width)))


class MinHasher:
    """``samples`` MinHash values of a set of 64-bit hashes, by multiply-shift permutations."""

    BLOCK = 4096

    def __init__(self, samples: int, seed: int = 20):
        self.factors = np.random.default_rng(seed).integers(1, 2**63, (samples, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def __call__(self, items: np.ndarray) -> np.ndarray:
        low = np.full(len(self.factors), 2**32 - 1, np.uint64)
        for i in range(0, len(items), self.BLOCK):
            np.minimum(low, ((items[None, i : i + self.BLOCK] * self.factors) >> SHIFT_32).min(axis=1), out=low)
        return low


def odd_sketch(items: np.ndarray, bits: int) -> np.ndarray:
    """Parity bitmap of a set: each item flips one of ``bits`` bits. Returned as signed 64-bit words.

    The XOR of two sketches is the sketch of the sets' symmetric difference, so
    its population count never exceeds the size of that difference.
    """
    at = (mixed(items) % np.uint64(bits)).astype(np.int64)
    odd = (np.bincount(at, minlength=bits) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64)
