"""Removing every stretch of text that occurs twice or more in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.llm.shingles import mixed
from wellspring.llm.vectors import block_pairs
from wellspring.session import checkpointed

GRAM = 40  # bytes of the substring that represents a window
CONTEXTS = 4000  # contexts compared in one task, about
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)

RUNS = "place long, gram long, content long, start int, windows int, again boolean"


class PrefixHashes:
    """Polynomial hashes modulo 2^64 of any substring of a text, from hashes of its prefixes."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        size = 1 << size.bit_length()
        factors = np.ones((2, size), np.uint64)
        factors[0, 1:], factors[1, 1:] = BASE, INVERSE
        self.powers, self.inverses = np.multiply.accumulate(factors, axis=1)

    def read(self, text: np.ndarray) -> PrefixHashes:
        if len(text) >= len(self.powers):
            self._grow(len(text))
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * self.powers[: len(text)], out=self.sums[1:])
        return self

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverses[start])


def window_runs(text: np.ndarray, size: int, hashes: PrefixHashes) -> tuple[np.ndarray, ...]:
    """(gram, content, start, windows, again) of each run of neighbouring windows with one representative.

    A window of ``size`` bytes is represented by the smallest hash of its ``GRAM``-byte substrings, so
    equal windows have equal representatives wherever they stand. ``content`` is the hash of all bytes of the
    run's windows; ``again`` tells that the representative recurs in the run, which may then repeat itself.
    """
    hashes.read(text)
    n, width = len(text), size - GRAM + 1
    at = np.arange(n - GRAM + 1)
    grams = hashes.of(at, at + GRAM)
    least, span = grams, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    windows = np.diff(np.r_[start, len(least)])
    padded = np.r_[grams, np.zeros(2 * width, np.uint64)]
    again = np.empty(len(start), bool)
    for i in range(0, len(start), 4096):
        first = start[i : i + 4096]
        found = first + np.lib.stride_tricks.sliding_window_view(padded, width)[first].argmin(axis=1)
        later = np.lib.stride_tricks.sliding_window_view(padded, width)[found + 1]
        again[i : i + 4096] = (later == grams[found][:, None]).any(axis=1)
    return least[start], hashes.of(start, start + windows - 1 + size), start, windows, again


def repeated_windows(texts: list[bytes], size: int, hashes: PrefixHashes) -> np.ndarray:
    """For every position of the joined texts, whether the window that starts there occurs twice or more.

    Windows are put in order by their hashes, taken from the prefix hashes in constant time; equal neighbours are
    then compared byte by byte.
    """
    joined = np.frombuffer(b"".join(texts), np.uint8)
    hashes.read(joined)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begin = np.cumsum(lengths) - lengths
    count = lengths - size + 1
    starts = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
    value = hashes.of(starts, starts + size)
    order = np.argsort(value)
    same = np.flatnonzero(value[order[1:]] == value[order[:-1]])
    a, b = starts[order[same]], starts[order[same + 1]]
    windows = np.lib.stride_tricks.sliding_window_view(joined, size)
    repeated = np.zeros(len(joined), bool)
    for i in range(0, len(a), 1 << 15):
        equal = (windows[a[i : i + (1 << 15)]] == windows[b[i : i + (1 << 15)]]).all(axis=1)
        repeated[a[i : i + (1 << 15)][equal]] = True
        repeated[b[i : i + (1 << 15)][equal]] = True
    return repeated


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs of the bytes that the spans cover."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.r_[True, starts[1:] > ends[:-1]])
    return list(zip(starts[new].tolist(), ends[np.r_[new[1:] - 1, len(ends) - 1]].tolist()))


def remove_repeated_text(docs: DataFrame, size: int = 200) -> DataFrame:
    """Remove each byte covered by a ``size``-byte string that also starts anywhere else, in any text.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the remaining
    bytes), one row per document. Strings are judged on the input; matches never cross documents. A null text is empty.
    Rows that repeat a doc_id are texts of their own, so a repeated row of ``size`` bytes or more is removed wholly.

    Every window is represented by one of its substrings, and neighbouring windows with one representative form a run.
    A run whose representative occurs nowhere else is unique. Runs that are equal as a whole are repeated. The bytes
    of the others, around the edges of repeated passages, are compared window by window among the runs with their
    representative, in tasks of bounded size.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    texts = texts.withColumn("place", F.xxhash64("doc_id", "text"))

    def find_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = PrefixHashes()
        for batch in batches:
            found = [(place, window_runs(np.frombuffer(text, np.uint8), size, hashes)) for place, text in zip(batch["place"], batch["text"])]
            parts = [np.concatenate([r[i] for _, r in found] or [np.empty(0)]) for i in range(5)]
            places = np.repeat(np.array([p for p, _ in found], np.int64), [len(r[0]) for _, r in found])
            yield pd.DataFrame({"place": places, "gram": parts[0].view(np.int64), "content": parts[1].view(np.int64), "start": parts[2].astype("i4"), "windows": parts[3].astype("i4"), "again": parts[4].astype(bool)})

    runs = texts.where(F.length("text") >= size).select("place", "text").mapInPandas(find_runs, RUNS)
    grams = runs.groupBy("gram").agg(F.sum(F.when(F.col("again"), 2).otherwise(1)).alias("n")).where("n > 1").select("gram")
    runs = checkpointed(runs.join(grams, "gram"))
    contents = runs.groupBy("gram", "content").agg(F.count("*").alias("copies"), F.min(F.struct("place", "start", "windows", "again")).alias("run"))
    contents = checkpointed(contents)
    several = contents.groupBy("gram").agg(F.count("*").alias("contents")).where("contents > 1").select("gram")
    whole = runs.join(contents.where("copies > 1").select("gram", "content"), ["gram", "content"], "left_semi")
    whole = whole.select("place", "start", (F.col("start") + F.col("windows") - 1 + size).alias("end"))

    mixed_runs = contents.join(several, "gram", "left_semi").union(contents.where("run.again").join(several, "gram", "left_anti"))
    asked = mixed_runs.select("run.*", "gram", (F.col("copies") == 1).alias("open"))
    asked = asked.groupBy("place").agg(F.collect_list(F.struct("start", "windows", "gram", "open")).alias("runs"))
    contexts = texts.select("place", "text").join(asked, "place").select("place", "text", F.explode("runs").alias("run"))
    contexts = contexts.select("place", "run.start", "run.gram", "run.open", F.expr(f"substring(text, run.start + 1, run.windows - 1 + {size})").alias("bytes"))
    contexts = checkpointed(contexts.dropDuplicates(["place", "start"]))
    buckets = contexts.count() // CONTEXTS + 1
    contexts = contexts.withColumn("bucket", F.pmod("gram", F.lit(buckets))).withColumn("context", F.xxhash64("place", "start"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found = group["bytes"].tolist()
        repeated = repeated_windows(found, size, PrefixHashes())
        edges = np.flatnonzero(np.diff(np.r_[False, repeated, False].astype(np.int8)))
        first, last = edges[::2], edges[1::2] - 1  # runs of window starts; none crosses a context
        begin = np.cumsum([0, *map(len, found)])
        owner = np.searchsorted(begin, first, "right") - 1
        start = first - begin[owner] + group["start"].to_numpy()[owner]
        out = pd.DataFrame({"place": group["place"].to_numpy()[owner], "start": start, "end": start + last - first + size})
        return out[group["open"].to_numpy()[owner]]

    parted = block_pairs(contexts, ["bucket"], 4 * CONTEXTS, "context").groupBy("bucket", "low", "high").applyInPandas(compare, "place long, start int, end int")
    spans = whole.union(parted).groupBy("place").agg(F.collect_set(F.struct("start", "end")).alias("spans")).withColumnRenamed("place", "of")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, found in zip(batch["text"], batch["spans"]):
                if found is None or not len(found):
                    rows.append((len(text), 0, 0, text))
                    continue
                gone = _merged(np.array([s["start"] for s in found]), np.array([s["end"] for s in found]))
                kept = [text[a:b] for (_, a), (b, _) in zip([(0, 0), *gone], [*gone, (len(text), 0)])]
                rows.append((len(text), sum(b - a for a, b in gone), len(gone), b"".join(kept)))
            out = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])
            yield out.assign(doc_id=batch["doc_id"].astype("Int64"))[["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]]

    joined = texts.join(spans, F.col("place") == F.col("of"), "left").select("doc_id", "text", "spans")
    return joined.mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
