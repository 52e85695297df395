"""Grouping spelling variants: words of a corpus that are one edit apart, found in trees over their letter counts."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.session import checkpointed

# Letters are those of Latin-1: a-z, then U+00C0 to U+00FF.
LETTER = np.zeros(256, np.int64)
LETTER[97:123], LETTER[192:] = np.arange(26), np.arange(26, 90)
LETTERS = 90
SAMPLE = 1 << 16  # words that the regions of the search are fitted on
REGION = 20_000  # words in a region, about
LEAF = 8
LONGEST = 64  # longer words are too rare to need regions
COUNTED = 250_000  # different words counted before they are passed on
CHUNK = 2048


def _counts(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = re.compile(f"[a-zÀ-ÿ]{{{words},}}")
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(runs.findall(text.lower().decode(errors="replace")))  # on bytes: A-Z only
                if len(found) > COUNTED:
                    yield pd.DataFrame(found.items(), columns=["word", "n"])
                    found.clear()
        yield pd.DataFrame(found.items(), columns=["word", "n"])

    return run


def letter_codes(words: list[str]) -> np.ndarray:
    """A row of Latin-1 codes for each of some words of equal length."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    at = np.repeat(np.arange(len(codes)) * LETTERS, codes.shape[1]) + LETTER[codes.ravel()]
    return np.bincount(at, minlength=len(codes) * LETTERS).reshape(-1, LETTERS).astype(np.int32)


class LetterTree:
    """K-d tree over letter counts: each node parts the words by how often one letter occurs in them."""

    def __init__(self, counts: np.ndarray, leaf: int):
        self.letter, self.most, self.right, self.start, self.end = [], [], [], [], []
        order = []

        def grow(rows: np.ndarray) -> int:
            node = len(self.letter)
            split = self._split(counts[rows]) if len(rows) > leaf else None
            for column, value in zip((self.letter, self.most, self.right, self.start, self.end), (*(split or (-1, 0)), 0, len(order), 0)):
                column.append(value)
            if split:
                more = counts[rows, split[0]] > split[1]
                grow(rows[~more])  # the left child follows its parent
                self.right[node] = grow(rows[more])
            else:
                order.extend(rows.tolist())
            self.end[node] = len(order)
            return node

        grow(np.arange(len(counts)))
        self.order = np.array(order, np.int64)
        self.letter, self.most, self.right, self.start, self.end = (np.array(x, np.int64) for x in (self.letter, self.most, self.right, self.start, self.end))

    @staticmethod
    def _split(counts: np.ndarray) -> tuple[int, int] | None:
        """The letter and count that part the words most evenly; None if all have the same letters."""
        shares = np.stack([(counts > most).mean(axis=0) for most in range(3)])
        most, letter = np.unravel_index(np.abs(shares - 0.5).argmin(), shares.shape)
        if 0 < shares[most, letter] < 1:
            return int(letter), int(most)
        low, high = counts.min(axis=0), counts.max(axis=0)
        letter = int((high - low).argmax())
        return (letter, int(low[letter] + high[letter]) // 2) if high[letter] > low[letter] else None

    def search(self, counts: np.ndarray, add: bool, drop: bool) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) of every leaf whose box holds a row's counts, with one letter more if ``add`` and one less if ``drop``."""
        row = np.arange(len(counts))
        node = np.zeros(len(counts), np.int64)
        added, dropped = np.full(len(counts), -1 if add else -2), np.full(len(counts), -1 if drop else -2)
        rows, leaves = [], []
        while len(row):
            inner = self.letter[node] >= 0
            rows.append(row[~inner])
            leaves.append(node[~inner])
            row, node, added, dropped = row[inner], node[inner], added[inner], dropped[inner]
            letter, most = self.letter[node], self.most[node]
            count = counts[row, letter] + (added == letter) - (dropped == letter)
            more = count > most
            up, down = np.flatnonzero((count == most) & (added == -1)), np.flatnonzero((count == most + 1) & (dropped == -1))
            near = np.where(more, self.right[node], node + 1)
            node = np.concatenate([near, self.right[node[up]], node[down] + 1])
            added, dropped = np.concatenate([added, letter[up], added[down]]), np.concatenate([dropped, dropped[up], letter[down]])
            row = np.concatenate([row, row[up], row[down]])
        return np.concatenate([*rows, row]), np.concatenate([*leaves, node])


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of ``b`` come from those of ``a`` by one replaced letter or, where they are longer by one, by one inserted letter."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    size = a.shape[1]
    head, tail = a != b[:, :size], (a != b[:, 1:])[:, ::-1]
    same = [np.where(x.any(axis=1), x.argmax(axis=1), size) for x in (head, tail)]
    return same[0] + same[1] >= size


def near_pairs(queries: np.ndarray, words: np.ndarray, tree: LetterTree) -> tuple[np.ndarray, np.ndarray]:
    """(query, word) of all pairs one edit apart, both given by their letter codes; ``tree`` holds the words."""
    found = [(np.empty(0, np.int64),) * 2]
    for begin in range(0, len(queries), CHUNK):
        part = queries[begin : begin + CHUNK]
        row, leaf = tree.search(letter_counts(part), add=True, drop=queries.shape[1] == words.shape[1])
        size = tree.end[leaf] - tree.start[leaf]
        for some in np.split(np.arange(len(row)), np.flatnonzero(np.diff(np.cumsum(size) >> 20)) + 1):
            n = size[some]
            query = np.repeat(row[some], n)
            word = tree.order[np.repeat(tree.start[leaf[some]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            near = one_edit(part[query], words[word])
            found.append((query[near] + begin, word[near]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _regions(trees: dict[int, LetterTree]):
    """Each word in its own region, and in all others that may hold words one edit away of its length or one more."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, group in batch.groupby(batch["word"].str.len()):
                counts = letter_counts(letter_codes(group["word"].tolist())) if {length, length + 1} & trees.keys() else None
                for size in (length, length + 1):
                    row, leaf = trees[size].search(counts, True, size == length) if size in trees else (np.arange(len(group)), 0)
                    home = np.zeros(len(row), bool)
                    if size == length:
                        own = trees[size].search(counts, False, False) if size in trees else (row, 0)
                        at = np.zeros(len(group), np.int64)
                        at[own[0]] = own[1]
                        home = at[row] == leaf
                    out = group.iloc[row]
                    yield pd.DataFrame({"length": size, "region": leaf, "home": home, "word": out["word"].to_numpy(), "n": out["n"].to_numpy()})

    return run


def _links(group: pd.DataFrame) -> pd.DataFrame:
    """Near words of a region's queries among its own words; pairs of unequal length are found once and told both ways."""
    home, size = group["home"].to_numpy(), group["length"].iloc[0]
    names, n = group["word"].to_numpy(object), group["n"].to_numpy()
    own, found = np.flatnonzero(home), [(np.empty(0, np.int64),) * 2]
    if len(own):
        words, lengths = letter_codes(names[own].tolist()), group["word"].str.len().to_numpy()
        tree = LetterTree(letter_counts(words), LEAF)
        for length in np.unique(lengths):
            asked = np.flatnonzero(lengths == length)
            query, word = near_pairs(letter_codes(names[asked].tolist()), words, tree)
            found.append((asked[query], own[word]))
            if length < size:
                found.append((own[word], asked[query]))
    word, near = (np.concatenate([f[i] for f in found]) for i in range(2))
    return pd.DataFrame({"word": names[word], "near": names[near], "near_n": n[near]})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words of ``vocabulary`` (word, n) one edit apart, in both directions.

    An edit replaces, inserts or deletes one letter, so it changes at most two letter counts by one. For each
    length, a k-d tree over the letter counts of a sample parts the words into regions; a word is also sent to the other
    regions, of its length and the next, whose box is that near. In each region a deeper tree finds the few words
    to compare letter by letter. The sample sets the size of the regions only.
    """
    known = vocabulary.count()
    rows = vocabulary.where(F.char_length("word") <= LONGEST).select("word").orderBy(F.xxhash64("word"), "word").limit(SAMPLE).collect()
    by_length: dict[int, list[str]] = {}
    for row in rows:
        by_length.setdefault(len(row["word"]), []).append(row["word"])
    leaf = max(4, int(REGION * min(1, SAMPLE / max(1, known))))
    trees = {size: LetterTree(letter_counts(letter_codes(words)), leaf) for size, words in by_length.items() if len(words) > leaf}
    parted = vocabulary.mapInPandas(_regions(trees), "length int, region long, home boolean, word string, n long")
    return parted.groupBy("length", "region").applyInPandas(_links, "word string, near string, near_n long")


def spelling_variants(docs: DataFrame, letters: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """Words of all texts with the form that each is probably a variant of.

    Words are runs of Latin letters (A-Z in lower case, U+00C0 to U+00FF as they are) with at least ``letters`` letters
    and ``least`` occurrences in all. Two are near if one edit apart. Returns ``word``, ``form``: its most
    frequent near word (the first in code-point order if several are), if that occurs at least ``ratio`` times as often, ``root``: the last
    word when forms are followed on from it, the word's own count ``n``, ``n_near`` (near words) and ``form_n``. Null
    texts have no words; repeated rows count as often as they occur. Other columns are not used.
    """
    texts = docs.select(F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    counted = texts.mapInPandas(_counts(letters), "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = checkpointed(counted.where(F.col("n") >= least))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    variant = -F.col("best.n") >= ratio * F.col("n")
    words = checkpointed(words.join(near, "word", "left").select(
        "word", F.when(variant, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(variant, -F.col("best.n")).alias("form_n")))

    # Each round doubles the steps that a root is away. Counts grow along the forms, so there are few.
    roots = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = checkpointed(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not roots.where("moved").take(1):
            break
        roots = roots.drop("moved")
    return words.join(roots.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
