"""Removing passages of many words that occur elsewhere too, found with full-text indexes of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.llm.repeated_text import PrefixHashes
from wellspring.llm.shingles import mixed
from wellspring.llm.word_index import repeated_spans
from wellspring.session import checkpointed

SEED = 12  # words that choose the index of a window
INDEXED = 8000  # stretches of text in one index, about
CROWD = 500  # different stretches around one seed, beyond which its windows are counted one by one
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
RUNS = "place long, seed long, content long, first int, windows int"


def word_hashes(text: bytes, hashes: PrefixHashes) -> np.ndarray:
    """A hash of each word (run of bytes that are not ASCII white space)."""
    data = np.frombuffer(text, np.uint8)
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = SPACE[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return hashes.read(data).of(edges[::2], edges[1::2])


def piece_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` neighbouring words, put together from pieces whose lengths are powers of two."""
    part, span, out, done = words, 1, None, 0
    n = len(words) - width + 1
    while True:
        if width & span:
            out = part[:n] if out is None else mixed(out) + part[done : done + n]
            done += span
        if done == width:
            return mixed(out)
        part, span = mixed(part[:-span]) + part[span:], 2 * span


def seed_runs(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(seed, first, windows) of the runs of neighbouring ``size``-word windows that share a seed.

    The seed of a window is the piece with the smallest hash in it, the leftmost if several are equal. It depends on
    the window's own words only, so equal windows have equal seeds wherever they stand.
    """
    pieces = piece_hashes(words, SEED)
    least = (pieces >> np.uint64(32) << np.uint64(32)) | np.arange(len(pieces), dtype=np.uint64)
    width, span = size - SEED + 1, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    return pieces[at[first]], first, np.diff(np.r_[first, len(at)])


def _runs(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, digest = PrefixHashes(), xxhash.xxh3_64_intdigest
        for batch in batches:
            places, found, contents = [], [], []
            for place, text in zip(batch["place"], batch["text"]):
                words = word_hashes(text, hashes)
                if len(words) < size:
                    continue
                seed, first, windows = seed_runs(words, size)
                raw = words.tobytes()
                contents += [digest(raw[a:b]) for a, b in zip((8 * first).tolist(), (8 * (first + windows - 1 + size)).tolist())]
                found.append((seed.view(np.int64), first, windows))
                places.append(np.full(len(first), place))
            seed, first, windows = (np.concatenate([f[i] for f in found] or [np.empty(0, np.int64)]) for i in range(3))
            yield pd.DataFrame({"place": np.concatenate([*places, np.empty(0, np.int64)]), "seed": seed, "content": np.array(contents, np.uint64).view(np.int64), "first": first.astype("i4"), "windows": windows.astype("i4")})

    return run


def _stretches(size: int):
    """The words of the runs that each text is asked for."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for place, text, asked in zip(batch["place"], batch["text"], batch["asked"]):
                words = text.split()
                rows += [(place, r["first"], r["twice"], r["bucket"], b" ".join(words[r["first"] : r["first"] + r["windows"] - 1 + size])) for r in asked]
            yield pd.DataFrame(rows, columns=["place", "first", "twice", "bucket", "words"])

    return run


def _windows(size: int):
    """The single windows of stretches, each named by a 128-bit hash."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for place, first, twice, text in zip(batch["place"], batch["first"], batch["twice"], batch["words"]):
                words = text.split()
                rows += [(place, first, i, twice, xxhash.xxh3_128_digest(b" ".join(words[i : i + size]))) for i in range(len(words) - size + 1)]
            yield pd.DataFrame(rows, columns=["place", "first", "start", "twice", "window"])

    return run


def _search(size: int):
    """Stream the stretches of one index through it. Those that stand in several places are indexed twice."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        ids: dict[bytes, int] = {}
        text = [np.array([ids.setdefault(word, len(ids) + 1) for word in words.split()], np.int64) for words in group["words"]]
        asked = len(text)
        text += [text[i] for i in np.flatnonzero(group["twice"])]
        lengths = np.fromiter(map(len, text), np.int64, len(text))
        begin = np.cumsum(lengths + 1) - lengths - 1
        joined = np.zeros(len(text) + lengths.sum(), np.int64)  # 0 stands between stretches
        joined[np.arange(lengths.sum()) + np.repeat(np.arange(len(text)), lengths)] = np.concatenate(text)
        part, start, end = repeated_spans(joined, begin[:asked], (begin + lengths)[:asked], size)
        return pd.DataFrame({"place": group["place"].to_numpy()[part], "first": group["first"].to_numpy()[part], "start": start - begin[part], "end": end - begin[part]})

    return run


def _keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text without the words of its spans."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"]):
            words = text.split()
            if spans is None:
                rows.append((len(words), 0, b" ".join(words)))
                continue
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, [s["start"] for s in spans], 1)
            np.add.at(change, [s["end"] for s in spans], -1)
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
            rows.append((len(words), len(words) - len(kept), b" ".join([words[i] for i in kept.tolist()])))
        out = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])
        yield out.assign(doc_id=batch["doc_id"].astype("Int64"))[["doc_id", "n_words", "n_removed", "kept"]]


def remove_repeated_passages(docs: DataFrame, size: int = 35) -> DataFrame:
    """Remove each word covered by a window of ``size`` words that also starts anywhere else, in any text.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the other words, joined by one space), one row per
    document; other columns are left out. Words are runs of characters that are not ASCII white space. Windows are judged on the
    input and never cross documents. A null text has no words. Rows that repeat a doc_id are texts of their own,
    so a repeated row of ``size`` words or more is removed wholly.

    Neighbouring windows with one seed form a stretch; windows whose seed occurs nowhere else are unique. Stretches
    with equal seeds go to one index, equal ones as a single one. There a backward search follows every stretch
    and reports the spans that occur twice. So each index is of bounded size, and a text meets only those
    that can hold its windows. Where more than ``CROWD`` different stretches surround a seed, as at the edges of a
    passage that much of the corpus shares, their windows are dealt out one by one and counted instead.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    texts = texts.withColumn("place", F.xxhash64("doc_id", "text"))
    runs = texts.where(F.length("text") >= 2 * size - 1).select("place", "text").mapInPandas(_runs(size), RUNS)
    seeds = checkpointed(runs.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed"))  # written, so that Spark can split the join on a common seed
    runs = checkpointed(runs.join(seeds, "seed"))

    stretch = ["seed", "content"]
    different = checkpointed(runs.groupBy(*stretch).agg(F.count("*").alias("copies"), F.min(F.struct("place", "first", "windows")).alias("one")))
    buckets = different.count() // INDEXED + 1
    crowds = different.groupBy("seed").agg(F.count("*").alias("n")).where(F.col("n") > CROWD).select("seed", F.lit(-1).alias("crowd"))
    asked = different.join(crowds, "seed", "left").select("one.*", (F.col("copies") > 1).alias("twice"), F.coalesce("crowd", F.pmod("seed", F.lit(buckets))).alias("bucket"))
    asked = asked.groupBy("place").agg(F.collect_list(F.struct("first", "windows", "twice", "bucket")).alias("asked")).withColumnRenamed("place", "of")
    stretches = texts.join(asked, F.col("place") == F.col("of")).select("place", "text", "asked")
    stretches = checkpointed(stretches.mapInPandas(_stretches(size), "place long, first int, twice boolean, bucket long, words binary"))

    spans = "place long, first int, start int, end int"
    found = stretches.where("bucket >= 0").groupBy("bucket").applyInPandas(_search(size), spans)
    windows = stretches.where("bucket < 0").mapInPandas(_windows(size), "place long, first int, start int, twice boolean, window binary")
    again = windows.groupBy("window").agg(F.sum(F.col("twice").cast("int") + 1).alias("n")).where("n > 1").select("window")
    found = found.union(windows.join(again, "window").select("place", "first", "start", (F.col("start") + size).alias("end")))

    # What holds for one stretch holds for all that are equal to it.
    equal = runs.join(different.select(*stretch, F.col("one.place").alias("of"), F.col("one.first").alias("of_first")), stretch)
    found = found.select(F.col("place").alias("of"), F.col("first").alias("of_first"), "start", "end")
    spans = equal.join(found, ["of", "of_first"]).select("place", (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end")).alias("end"))
    spans = spans.groupBy("place").agg(F.collect_set(F.struct("start", "end")).alias("spans")).withColumnRenamed("place", "of")
    joined = texts.join(spans, F.col("place") == F.col("of"), "left").select("doc_id", "text", "spans")
    return joined.mapInPandas(_keep, "doc_id long, n_words long, n_removed long, kept binary")
