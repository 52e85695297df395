"""What each quality filter removes, in every order of the filters, kept up to date as files arrive."""

from __future__ import annotations

import hashlib
import pickle
import re
from collections import Counter
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

FILTERS = "ABCDE"  # few words, repetitive, capitals, symbols, copy of another text
COPY = 1 << FILTERS.index("E")
CAPITALS, CONTINUATION = bytes(range(65, 91)), bytes(range(128, 192))
SYMBOLS = re.compile(rb"[#$%&*|]")
BUCKET_BYTES = 8 << 20  # input per group of texts that share their state
NO_ID = (1 << 63) - 1

KIND = ["part", "mask", "good", "toxic"]
CHANGES = "part string, mask int, good boolean, toxic boolean, n long"


def failures(text: bytes) -> int:
    """Bits of the filters that a text fails by itself: all but the last."""
    words = text.split()
    return (
        (len(words) < 50)
        | (100 * len(set(words)) < 65 * len(words)) << 1
        | (100 * (len(text) - len(text.translate(None, CAPITALS))) > 5 * len(text.translate(None, CONTINUATION))) << 2
        | (SYMBOLS.search(text) is not None) << 3
    )


class SmallestIds(dict):
    """Per text, its smallest doc_id so far and how many rows of each kind have that id.

    ``changes`` collects what that means for the counters: rows with a larger id are copies, and when a smaller id
    arrives, the rows counted as originals before are taken back and counted as copies.
    """

    def __init__(self, known: dict = {}):
        super().__init__(known)
        self.changes: Counter = Counter()

    def add(self, text: bytes, doc_id: int, kind: tuple, n: int = 1) -> None:
        smallest, rows = self.get(text, (doc_id, {}))
        if doc_id > smallest:
            self.copies(kind, n)
            return
        if doc_id < smallest:
            for other, m in rows.items():
                self.changes[other] -= m
                self.copies(other, m)
            rows = {}
        self[text] = doc_id, {**rows, kind: rows.get(kind, 0) + n}
        self.changes[kind] += n

    def copies(self, kind: tuple, n: int) -> None:
        part, mask, *labels = kind
        self.changes[part, mask | COPY, *labels] += n


def _judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A hash of each text and the filters it fails."""
    for batch in batches:
        hashes = [hashlib.blake2b(text, digest_size=16).digest() for text in batch["text"]]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "part": batch["part"], "text": hashes, "mask": [failures(text) for text in batch["text"]]})


def _settle(buckets: int):
    """Count the copies within a batch, so that a text sends one row however often it occurs there."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = SmallestIds()
            for text, doc_id, *kind in zip(*(batch[c] for c in ("text", "doc_id", *KIND))):
                seen.add(text, doc_id, tuple(kind))
            rows = [(int.from_bytes(text[:8]) % buckets, text, i, *kind, n) for text, (i, kinds) in seen.items() for kind, n in kinds.items()]
            rows += [(k % buckets, None, None, *kind, n) for k, (kind, n) in enumerate(seen.changes.items()) if kind[1] & COPY and n]
            yield pd.DataFrame(rows, columns=["bucket", "text", "doc_id", *KIND, "n"]).astype({"doc_id": "Int64"})

    return run


def _count(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters from the rows of one bucket of texts, whose smallest ids are the state."""
    known = SmallestIds(pickle.loads(state.get[0]) if state.exists else {})
    for batch in batches:
        for text, doc_id, n, *kind in zip(*(batch[c] for c in ("text", "doc_id", "n", *KIND))):
            if text is None:
                known.changes[tuple(kind)] += n
            else:
                known.add(text, int(doc_id), tuple(kind), n)
    state.update((pickle.dumps(dict(known)),))
    yield pd.DataFrame([(*kind, n) for kind, n in known.changes.items() if n], columns=[*KIND, "n"])


def count_failures(spark: SparkSession, path: str, labels: DataFrame, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """Documents by ``part`` (their source), ``mask`` (bits of the filters they fail), ``good`` and ``toxic``, with their number ``n``.

    Streams the Parquet files at ``path`` (doc_id, text, source) that ``folder`` has not counted yet, in micro-batches of
    ``files_per_batch`` files. The folder keeps the stream's checkpoint and every change of the counters, so a
    stopped run goes on where it was, and a later call counts the files that arrived since. The order of files does
    not matter: a document counts as a copy if its text also has a smaller doc_id, whenever that arrives.

    ``labels`` (doc_id, quality, toxic) say which documents are good or toxic; the others are neither. Null texts are
    empty and null sources are the part ''. Rows that repeat a doc_id and its text are no copies of each other.
    A null doc_id is larger than any other. Texts are compared by 128-bit hashes.

    Texts share their state in buckets, as a call per text would cost more than reading it.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    buckets = files.getContentSummary(place).getLength() // BUCKET_BYTES + 1
    changes = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/changes")
    changes.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(changes)

    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))
    docs = spark.readStream.schema(spark.read.parquet(path).select("doc_id", "text", "source").schema).option("maxFilesPerTrigger", files_per_batch)
    docs = docs.parquet(f"{path[:-1]}[{path[-1]}]")  # a pattern may also match a single file
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    judged = docs.mapInPandas(_judge, "doc_id long, part string, text binary, mask int").join(marks, F.col("doc_id") == F.col("labelled"), "left")
    judged = judged.select("text", "doc_id", "part", "mask", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))
    settled = judged.mapInPandas(_settle(buckets), f"bucket long, text binary, doc_id long, {CHANGES}")
    counted = settled.groupBy("bucket").applyInPandasWithState(_count, CHANGES, "texts binary", "append", GroupStateTimeout.NoTimeout)
    stream = counted.writeStream.format("parquet").option("path", f"{folder}/changes").option("checkpointLocation", f"{folder}/checkpoint")
    stream.trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(CHANGES).parquet(f"{folder}/changes").groupBy(*KIND).agg(F.sum("n").alias("n")).where("n != 0")


def filter_outcomes(spark: SparkSession) -> DataFrame:
    """What happens at each step of each order of the filters to a document that fails those in ``mask``.

    ``share`` is the number of orders in which the step's filter removes the document.
    """
    rows = []
    for order in permutations(range(len(FILTERS))):
        name, before = "".join(FILTERS[i] for i in order), 0
        for step, i in enumerate(order, 1):
            for mask in range(1 << len(FILTERS)):
                gone, fails = bool(mask & before), bool(mask >> i & 1)
                share = factorial(len(FILTERS)) // mask.bit_count() if fails else 0
                rows.append((mask, name, step, int(not gone and not fails), int(fails and not gone), int(fails and gone), int(mask == 1 << i), share))
            before |= 1 << i
    return spark.createDataFrame(rows, "mask int, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, share long")


def filter_interactions(counted: DataFrame) -> DataFrame:
    """Per part, order of the filters and step: documents kept, removed and lost, from the result of :func:`count_failures`.

    ``shapley`` is what the step's filter removes, summed over all orders.
    """
    total = {c: F.sum(F.col(c) * F.col("n")) for c in ("kept", "removed", "redundant", "unique_fails")}
    total |= {f"{c}_lost": F.sum(F.when(F.col(c), F.col("removed") * F.col("n")).otherwise(0)) for c in ("good", "toxic")}
    total["shapley"] = F.sum(F.col("share") * F.col("n"))
    found = counted.join(F.broadcast(filter_outcomes(counted.sparkSession)), "mask")  # as many rows whatever the input
    return found.groupBy("part", "filter_order", "step").agg(*(value.cast("long").alias(name) for name, value in total.items()))
