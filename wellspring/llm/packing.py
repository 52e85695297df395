"""Packing tokenized documents into training sequences of several context sizes."""

from __future__ import annotations

import bisect
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.llm.batches import slices

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "context long, step_group long"
)
GROUP_TOKENS = 1 << 16


# Byte-level models spell each byte as a visible character: printable Latin-1 bytes as themselves, the others from U+0100 on.
_VISIBLE = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
SPELLING = {b: chr(b) for b in _VISIBLE} | {b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
PLAIN_WORD = re.compile("([a-zß-öø-ÿ]+)([.,]?)")


class Places(dict):
    """A place for each word, in the order in which they were first asked for."""

    def __missing__(self, word: bytes) -> int:
        place = self[word] = len(self)
        return place


class WordTokens:
    """Token ids of whole texts, with the ids of each white-space-separated word looked up once.

    The tokenizer drops white space and never joins across it, so a text's ids are
    those of its words in sequence. It takes letters and a final full stop or comma apart and leaves
    lower-case Latin letters as they are, so the common words go straight to its merges; all others go through its every step.
    When more than ``LIMIT`` words are known, the half that was in the fewest texts is forgotten.
    """

    LIMIT = 600_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.marks = {mark: self.tokenizer.encode(mark, add_special_tokens=False).ids if mark else [] for mark in ("", ".", ",")}
        self.index = Places()
        self.starts, self.flat = np.zeros(1, np.int64), np.empty(0, np.uint32)
        self.texts = np.empty(0, np.uint32)  # that each word was in

    def forget(self) -> None:
        kept = np.sort(np.argsort(self.texts, kind="stable")[len(self.texts) // 2 :])
        words = list(self.index)
        self.index = Places({words[i]: place for place, i in enumerate(kept.tolist())})
        self.starts, self.flat = self._joined(kept)
        self.texts = self.texts[kept] // 2

    def _joined(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ends (after a 0) and ids of the words at the given places, one after the other."""
        first = self.starts[at]
        n = self.starts[at + 1] - first
        ends = np.concatenate([[0], np.cumsum(n)])
        return ends, self.flat[np.repeat(first - ends[:-1], n) + np.arange(ends[-1])]

    @staticmethod
    def words(text: bytes) -> list[bytes]:
        """The text's words, with A-Z in lower case unless it may spell a special token."""
        return (text if b"<|" in text else text.lower()).split()

    def word_ids(self, word: str) -> list[int]:
        plain = PLAIN_WORD.fullmatch(word)
        if not plain:
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        letters, mark = plain.groups()
        if not letters.isascii():
            letters = "".join(map(SPELLING.__getitem__, letters.encode()))
        return [token.id for token in self.merge(letters)] + self.marks[mark]

    def ids(self, texts: list[bytes], end: int) -> list[np.ndarray]:
        """The token ids of each text and then ``end``. Words are tokenized when they are new."""
        if len(self.index) > self.LIMIT:
            self.forget()
        known, places = len(self.index), []
        for text in texts:
            words = self.words(text)
            places.append(np.fromiter(map(self.index.__getitem__, words), np.int64, len(words)))
        fresh = [self.word_ids(word.decode()) for word in islice(self.index, known, None)]
        ends = self.starts[-1] + np.cumsum(np.fromiter(map(len, fresh), np.int64, len(fresh)))
        self.starts = np.concatenate([self.starts, ends])
        self.flat = np.concatenate([self.flat, np.fromiter((i for x in fresh for i in x), np.uint32)])
        self.texts = np.concatenate([self.texts, np.zeros(len(fresh), np.uint32)])
        out = []
        for at in places:
            self.texts[at] += 1
            out.append(np.append(self._joined(at)[1], np.uint32(end)).astype("<u4", copy=False))
        return out


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The words known to this Python process, which Spark uses for many tasks."""
    return WordTokens(path)


def pack_lengths(lengths: list[int], longest: int) -> list[list[tuple[int, int, int]]]:
    """Windows of (item, start, length) pieces, each window's total a power of two up to ``longest``.

    What exceeds the longest window is cut into full ones. The rest is routed to the
    smallest context size that holds it. From the largest tier down, each document
    opens a window of its tier's size, whose gap is filled from shorter ones: the longest that
    fits, again and again, then the head of one that doesn't fit. When the last gap finds no filler,
    the window is cut at powers of two.
    """
    windows, pool = [], []
    for i, n in enumerate(lengths):
        full = n // longest
        windows += [[(i, k * longest, longest)] for k in range(full)]
        if n % longest:
            pool.append((n % longest, i, full * longest))
    pool.sort()
    while pool:
        n, i, start = pool.pop()
        size = 1 << (n - 1).bit_length()
        window, gap = [(i, start, n)], size - n
        while gap and pool:
            at = bisect.bisect_right(pool, (gap, 1 << 62, 0)) - 1
            if at >= 0:
                m, j, begin = pool.pop(at)
            else:  # all are longer than the gap: take the head of the shortest
                m, j, begin = pool.pop(0)
                bisect.insort(pool, (m - gap, j, begin + gap))
                m = gap
            window.append((j, begin, m))
            gap -= m
        windows += [window] if not gap else _at_powers_of_two(window, size - gap)
    return windows


def _at_powers_of_two(window: list[tuple[int, int, int]], total: int) -> list[list[tuple[int, int, int]]]:
    out: list[list[tuple[int, int, int]]] = []
    room = 0
    for i, start, n in window:
        while n:
            if not room:
                room = 1 << (total.bit_length() - 1)
                total -= room
                out.append([])
            part = min(n, room)
            out[-1].append((i, start, part))
            start, n, room = start + part, n - part, room - part
    return out


def step_groups(windows: list[list[tuple[int, int, int]]]) -> list[int]:
    """A training step for each window: steps hold one context size, about as many tokens, and even attention work.

    Windows of a size are dealt in order of their attention cost (squared piece lengths), back and forth over the steps.
    """
    groups, first = [0] * len(windows), 0
    by_size: dict[int, list[tuple[int, int]]] = {}
    for k, w in enumerate(windows):
        by_size.setdefault(sum(n for *_, n in w), []).append((sum(n * n for *_, n in w), k))
    for size, found in sorted(by_size.items()):
        steps = -(-len(found) * size // GROUP_TOKENS)
        for place, (_, k) in enumerate(sorted(found, reverse=True)):
            turn, at = divmod(place, steps)
            groups[k] = first + (steps - 1 - at if turn % 2 else at)
        first += steps
    return groups


def _packer(path: str, longest: int, end: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = word_tokens(path)
        base = TaskContext.get().partitionId() << 36  # leaves room for 2^36 windows in a partition
        sequence = group = base
        for batch in batches:
            texts, ids = [text or b"" for text in batch["text"]], []
            for part in slices(texts):
                ids += tokens.ids(texts[part], end)
            windows = pack_lengths([len(x) for x in ids], longest)
            doc_ids, rows = batch["doc_id"].tolist(), []
            steps = step_groups(windows)
            for window, step in zip(windows, steps):
                offset, size = 0, sum(n for *_, n in window)
                for i, start, n in window:
                    rows.append((doc_ids[i], start, n, zlib.crc32(ids[i][start : start + n]), len(ids[i]), sequence, offset, size, group + step))
                    offset += n
                sequence += 1
            group += max(steps, default=-1) + 1
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])
            yield out.astype({"doc_id": "Int64"})

    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, longest: int = 4096, end: int = 2) -> DataFrame:
    """Pack all documents into sequences whose lengths are powers of two, so none needs padding.

    A document is its token ids and then ``end``; a null text has only ``end``. Returns a row
    for each piece: ``doc_id``, ``start`` (the document's ids before it), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, ``context`` (the sequence's length) and
    ``step_group``. ``tokenizer`` is the path of a tokenizers JSON file.

    Every task packs the documents that it reads, batch by batch, so no text is
    shuffled and memory is bounded by an Arrow batch. Repeated rows are packed as often as they occur.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(_packer(path, longest, end), PIECES)
