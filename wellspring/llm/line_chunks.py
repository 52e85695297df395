"""Removing passages of several lines that repeat across documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.llm.repeated_text import PrefixHashes
from wellspring.session import checkpointed

WINDOWS = "doc_id long, first int, lines int, content long"
PASSAGES = "doc_id long, first int, lines int, of long, of_first int"


def shortest_passages(lines: list[bytes], words: int, hashes: PrefixHashes) -> tuple[np.ndarray, ...]:
    """(first line, number of lines, hash) of the shortest passages that start or end at each line.

    A passage has two lines and ``words`` words at least. Every longer passage is covered by the shortest ones inside
    it, and these depend on its own lines only. So they are the same wherever it stands.
    """
    total = np.cumsum([0, *(len(line.split()) for line in lines)])
    at = np.arange(len(total))
    end = np.maximum(at + 2, np.searchsorted(total, total + words))
    start = np.minimum(at - 2, np.searchsorted(total, total - words, "right") - 1)
    spans = np.concatenate([np.stack([at, end])[:, end < len(total)], np.stack([start, at])[:, start >= 0]], axis=1)
    first, end = np.unique(spans, axis=1)
    hashes.read(np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines)))
    return first, end - first, hashes.of(first, end)


def _windows(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = PrefixHashes()
        for batch in batches:
            found = [shortest_passages(text.split(b"\n"), words, hashes) for text in batch["text"]]
            first, lines, content = (np.concatenate([f[i] for f in found] or [np.empty(0, np.uint64)]) for i in range(3))
            ids = np.repeat(batch["doc_id"].to_numpy(np.int64), [len(f[0]) for f in found])
            yield pd.DataFrame({"doc_id": ids, "first": first.astype("i4"), "lines": lines.astype("i4"), "content": content.view("i8")})

    return run


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Neighbouring windows that repeat neighbouring windows of one document, as one passage."""
    for batch in batches:
        for doc_id, *columns in batch.itertuples(index=False):
            first, lines, of, of_first = map(np.asarray, columns)
            order = np.lexsort((lines, first, of_first - first, of))
            first, end, of, of_first = first[order], (first + lines)[order], of[order], of_first[order]
            shift = of_first - first
            new = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (shift[1:] != shift[:-1]) | (first[1:] > end[:-1])])
            yield pd.DataFrame({"doc_id": doc_id, "first": first[new], "lines": np.maximum.reduceat(end, new) - first[new], "of": of[new], "of_first": of_first[new]})


def remove_repeated_lines(docs: DataFrame, words: int = 8) -> DataFrame:
    """``docs`` without the passages of several lines that occurred before, in order of doc_id and line.

    A passage is any run of two lines or more with ``words`` words or more in all. ``text`` loses every later copy of
    one; the first stays, and so do copies that overlap it. ``lines_removed`` (long) counts the lines taken from
    each text. Passages are matched by hash and then compared byte by byte with the first occurrence: one that
    differs stays.

    Null texts stay null. Single lines are never removed. Rows that repeat a doc_id count as one place, so
    they keep or lose a passage together. A null doc_id is not compared and stays whole. Existing columns
    ``lines_removed`` are replaced.
    """
    rows = docs.drop("lines_removed")
    texts = rows.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    several = texts.where(F.col("text").contains("\n")).select("doc_id", F.col("text").cast("binary").alias("text"))
    windows = checkpointed(several.mapInPandas(_windows(words), WINDOWS))
    repeated = windows.groupBy("content").agg(F.count("*").alias("copies")).where("copies > 1").select("content")
    windows = checkpointed(windows.join(repeated, "content"))
    places = windows.groupBy("content").agg(F.min(F.struct("doc_id", "first")).alias("place"))
    found = windows.join(places, "content").select("doc_id", "first", "lines", F.col("place.doc_id").alias("of"), F.col("place.first").alias("of_first"))
    found = found.where("doc_id != of or first >= of_first + lines")
    found = found.groupBy("doc_id").agg(F.collect_set(F.struct("first", "lines", "of", "of_first")).alias("w")).select("doc_id", "w.first", "w.lines", "w.of", "w.of_first")
    copies = checkpointed(found.mapInPandas(_joined, PASSAGES))

    # The bytes of repeated passages only, of copies and originals.
    originals = copies.select(F.col("of").alias("doc_id"), F.col("of_first").alias("first"), "lines").distinct()
    asked = copies.unionByName(originals, allowMissingColumns=True).groupBy("doc_id").agg(F.collect_list(F.struct("first", "lines", "of", "of_first")).alias("asked"))
    lines = texts.join(asked, "doc_id").select("doc_id", F.split("text", "\n").alias("line"), F.explode("asked").alias("asked"))
    passages = checkpointed(lines.select("doc_id", "asked.*", F.array_join(F.slice("line", F.col("asked.first") + 1, F.col("asked.lines")), "\n").alias("passage")))
    originals = passages.where("of is null").select(F.col("doc_id").alias("of"), F.col("first").alias("of_first"), "lines", F.col("passage").alias("original")).distinct()
    later = passages.where("of is not null").join(originals, ["of", "of_first", "lines"]).where("passage = original")
    taken = later.select("doc_id", F.explode(F.sequence("first", F.col("first") + F.col("lines") - 1)).alias("line"))
    taken = taken.groupBy("doc_id").agg(F.collect_set("line").alias("lines_taken")).withColumnRenamed("doc_id", "taken_from")

    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("lines_taken", i))
    joined = rows.join(taken, F.col("doc_id") == F.col("taken_from"), "left")
    text = F.when(F.col("lines_taken").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    removed = F.when(F.col("text").isNull() | F.col("lines_taken").isNull(), 0).otherwise(F.size("lines_taken")).cast("long")
    out = joined.withColumn("lines_removed", removed).withColumn("text", text)
    if "n_chars" in rows.columns:
        out = out.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(rows.schema["n_chars"].dataType))
    return out.select(*rows.columns, "lines_removed")
