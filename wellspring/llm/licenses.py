"""Finding licence notices in whole texts, spelled exactly or with a few errors."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words are runs of ASCII digits and letters and of all characters beyond ASCII; A-Z are lower-cased.
WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

# Phrases that name a licence wherever their words stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Short notices, the label each gives and the number of single-character errors it may hold.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": ("mit", 6),
    "licensed under the mit license": ("mit", 2),
    "released under the mit license": ("mit", 2),
    "licensed under the apache license": ("apache", 2),
    "apache software license": ("apache", 2),
    "gnu general public license": ("gpl", 2),
    "gnu lesser general public license": ("lgpl", 3),
    "gnu affero general public license": ("agpl", 3),
    "mozilla public license": ("mpl", 2),
    "redistribution and use in source and binary forms": ("bsd", 4),
    "creative commons attribution": ("cc", 2),
    "all rights reserved": ("reserved", 1),
    "spdx license identifier": ("spdx", 2),
}

FOUND = "n_words long, spans array<struct<label: string, exact: boolean, first_word: long, last_word: long, errors: int>>"


class Notice:
    """A notice and the exact pieces of it that locate candidates.

    Split into one piece more than the errors allowed, at least one piece of any
    match is free of errors, so texts without a piece need no approximate search.
    """

    def __init__(self, text: str, label: str, errors: int):
        self.label, self.errors, self.size = label, errors, len(text)
        cuts = [round(i * len(text) / (errors + 1)) for i in range(errors + 2)]
        self.seeds = [(text[a:b].encode(), a) for a, b in zip(cuts, cuts[1:])]
        self.pattern = regex.compile(rf"(?e)(?<= )(?:{regex.escape(text, literal_spaces=True)}){{e<={errors}}}(?= )".encode())

    def windows(self, words: bytes) -> Iterator[tuple[int, int]]:
        """Disjoint stretches of the text that hold every possible match."""
        around = []
        for seed, place in self.seeds:
            at = words.find(seed)
            while at >= 0:
                around.append((at - place - self.errors - 1, at - place + self.size + self.errors + 1))
                at = words.find(seed, at + 1)
        around.sort()
        start = end = -1
        for a, b in around:
            if a > end:
                if end >= 0:
                    yield max(start, 0), end
                start = a
            end = max(end, b)
        if end >= 0:
            yield max(start, 0), end

    def matches(self, words: bytes) -> Iterator[tuple[int, int, int]]:
        for start, end in self.windows(words):
            for m in self.pattern.finditer(words, start, min(end, len(words))):
                yield m.start(), m.end(), sum(m.fuzzy_counts)


class WordPlaces:
    """Index of the word that starts at a position, counted onwards from the last one asked for."""

    def __init__(self, words: bytes):
        self.words, self.at, self.count = words, 1, 0

    def __call__(self, position: int) -> int:
        if position < self.at:
            self.at, self.count = 1, 0
        self.count += self.words.count(b" ", self.at, position)
        self.at = position
        return self.count


def find_notices(text: bytes, phrases: list[tuple[bytes, str]], notices: list[Notice]) -> tuple[int, list[tuple]]:
    """The number of words and the (label, exact, first word, last word, errors) of each notice of a text."""
    found = text.translate(WORDS).split()
    words = b" " + b" ".join(found) + b" "
    hits = []
    for phrase, label in phrases:
        at = words.find(phrase)
        while at >= 0:
            hits.append((at + 1, at + len(phrase) - 1, label, True, 0))
            at = words.find(phrase, at + 1)
    for notice in notices:
        hits += [(a, b, notice.label, False, errors) for a, b, errors in notice.matches(words)]
    place, spans = WordPlaces(words), []
    for start, end, label, exact, errors in sorted(hits):
        first = place(start)
        spans.append((label, exact, first, first + words.count(b" ", start, end), errors))
    return len(found), spans


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, notices: dict[str, tuple[str, int]] | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and ``spans`` of licence notices, one row per document.

    A span has its ``label``, whether it is an ``exact`` phrase, its ``first_word`` and ``last_word`` (from 0) and
    its ``errors``. Null and empty texts have no words and no spans. Every place of a phrase counts, overlapping or repeated.
    """
    exact = [(f" {p} ".encode(), label) for p, label in (PHRASES if phrases is None else phrases).items()]
    known = NOTICES if notices is None else notices

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fuzzy = [Notice(text, label, errors) for text, (label, errors) in known.items()]
        for batch in batches:
            found = [find_notices(text or b"", exact, fuzzy) for text in batch["text"]]
            names = ("label", "exact", "first_word", "last_word", "errors")
            spans = [[dict(zip(names, s)) for s in spans] for _, spans in found]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_words": [n for n, _ in found], "spans": spans})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(run, f"doc_id long, {FOUND}")


def license_summary(spans: DataFrame) -> DataFrame:
    """One row per document from the result of :func:`scan_licenses`.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the exact phrases; ``labels`` holds those of
    all spans. ``score`` is 1 with an exact phrase, else falls with the errors of the best approximate notice, else is 0.
    """
    base = F.filter("spans", lambda s: s["exact"])
    starts = F.transform(base, lambda s: s["first_word"])
    closest = F.array_min(F.transform("spans", lambda s: s["errors"]))
    return spans.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform(base, lambda s: s["label"]))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("spans", lambda s: s["label"]))), ",").alias("labels"),
        F.when(F.size(base) > 0, 1.0).when(F.size("spans") > 0, 0.9 / (1 + 0.1 * closest)).otherwise(0.0).alias("score"),
    )
