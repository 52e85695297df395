"""Near-duplicate documents: banded MinHash candidates, odd sketches, full-set confirmation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.llm.components import connected_components
from wellspring.llm.shingles import MinHasher, WordHashes, mixed, odd_sketch, shingle_set
from wellspring.session import checkpointed

BANDS, ROWS = 32, 4  # a pair at similarity 0.8 shares no band with probability (1 - 0.8^4)^32, about 5e-8
SAMPLE_BITS, SET_BITS = 512, 1024

SIGNATURE = "doc_id long, n_shingles long, content binary, bands array<long>, sampled array<long>, whole array<long>"


def _signatures(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, minhash = WordHashes(), MinHasher(BANDS * ROWS)
        place = np.arange(BANDS * ROWS, dtype=np.uint64) << np.uint64(32)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                items = shingle_set(text or b"", words, hashes)
                if not len(items):
                    rows.append((doc_id, 0, None, None, None, None))
                    continue
                samples = minhash(items) | place
                keys = samples.reshape(BANDS, ROWS)
                band = keys[:, 0]
                for i in range(1, ROWS):
                    band = mixed(band) + keys[:, i]
                digest = xxhash.xxh3_128_digest(items.tobytes())
                rows.append((doc_id, len(items), digest, mixed(band).view(np.int64), odd_sketch(samples, SAMPLE_BITS), odd_sketch(items, SET_BITS)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "content", "bands", "sampled", "whole"]).astype({"doc_id": "Int64"})

    return run


def _full_sets(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(text or b"", words, hashes) for text in batch["text"]]
            yield pd.DataFrame({"content": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], "items": [s.view(np.int64) for s in sets]})

    return run


def _differing_bits(a: str, b: str, bits: int) -> Column:
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(bits // 64)), F.lit(0))


def _may_link(threshold: float) -> Column:
    """Keeps every pair at or above the threshold that the sketches can tell from a lesser one.

    Whole-set sketches give a strict bound: the symmetric difference is at most
    (1-t)/(1+t) of both sizes together. For long texts, whose bitmap is full, the
    sketch of the MinHash samples decides: a differing sample flips two bits at
    most, and at t = 0.8 more than 54 of 128 samples differ about once in 10^9.
    """
    samples = BANDS * ROWS
    spread = (threshold * (1 - threshold) / samples) ** 0.5
    most = 2 * samples * min(1.0, 1 - threshold + 6.2 * spread)
    return (_differing_bits("a_sampled", "b_sampled", SAMPLE_BITS) <= int(most)) & (
        _differing_bits("a_whole", "b_whole", SET_BITS) <= (F.col("a_n") + F.col("b_n")) * ((1 - threshold) / (1 + threshold)) + 1e-6
    )


def _side(classes: DataFrame, side: str) -> DataFrame:
    return classes.select(*(F.col(c).alias(f"{side}_{n}") for c, n in (("content", "content"), ("n_shingles", "n"), ("sampled", "sampled"), ("whole", "whole"))))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    a = sets.select(F.col("content").alias("a_content"), F.col("items").alias("a_items"))
    b = sets.select(F.col("content").alias("b_content"), F.col("items").alias("b_items"))
    shared = F.size(F.array_intersect("a_items", "b_items"))
    together = F.size("a_items") + F.size("b_items") - shared
    return pairs.join(a, "a_content").join(b, "b_content").where(100 * shared >= percent * together).select(*pairs.columns)


def _pairs_across(members: DataFrame, placed: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a band, lie in different components and pass the sketches."""
    members = members.join(placed, "content")
    split = members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("band")
    open_members = checkpointed(members.join(split, "band").join(classes.select("content", "n_shingles", "sampled", "whole"), "content"))
    a, b = (
        open_members.select("band", F.col("component").alias(f"{s}_component"), F.col("content").alias(f"{s}_content"), F.col("n_shingles").alias(f"{s}_n"), F.col("sampled").alias(f"{s}_sampled"), F.col("whole").alias(f"{s}_whole"))
        for s in "ab"
    )
    pairs = a.join(b, "band").where((F.col("a_component") < F.col("b_component")) & _may_link(percent / 100))
    return pairs.select("a_content", "b_content", "a_component", "b_component").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles reach ``percent`` % Jaccard similarity.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable over links) and ``kept`` (doc_id = component_id), one row per input
    row. Other columns of ``docs`` are not read.

    Documents with equal sets form one class first, so copies cost one row each.
    Classes meet in MinHash bands. In each band bucket all members are compared
    with one leader, the member that shares most buckets (usually the text from
    which the others were made), which joins nearly every group in linear work.
    Only buckets that then still hold several components are joined with
    themselves, across components, behind the sketches. Links are confirmed on
    full sets.

    Null or wordless texts have no shingles and link with nothing: each is its own
    component. Rows that repeat a doc_id are judged by their own texts. A null
    doc_id takes part, but is never a component's name unless all its ids are null.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    signatures = checkpointed(texts.mapInPandas(_signatures(words), SIGNATURE))
    classes = signatures.where("content is not null").dropDuplicates(["content"])

    buckets = classes.select("content", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = checkpointed(buckets.join(shared, "band"))
    weight = members.groupBy("content").agg(F.sum("members").alias("weight"))
    members = members.select("band", "content").join(weight, "content")
    leaders = members.groupBy("band").agg(F.max(F.struct("weight", "content"))["content"].alias("b_content"))
    stars = members.join(leaders, "band").where("content != b_content").select(F.col("content").alias("a_content"), "b_content").distinct()
    near = checkpointed(
        stars.join(_side(classes, "a"), "a_content").join(_side(classes, "b"), "b_content").where(_may_link(percent / 100)).select("a_content", "b_content")
    )

    bucketed = members.select("content").distinct()
    ids = signatures.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("first_id"))
    wanted = ids.join(bucketed, "content", "left_semi").select("first_id").distinct()
    chosen = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    sets = checkpointed(chosen.mapInPandas(_full_sets(words), "content binary, items array<long>").dropDuplicates(["content"]))

    links = checkpointed(_confirmed(near, sets, percent))
    groups = connected_components(links, "a_content", "b_content").withColumnRenamed("node", "content")
    placed = checkpointed(bucketed.join(groups, "content", "left").select("content", F.coalesce("component", "content").alias("component")))

    across = checkpointed(_confirmed(_pairs_across(members.select("band", "content"), placed, classes, percent), sets, percent))
    merged = connected_components(across, "a_component", "b_component").toDF("component", "joined")
    placed = placed.join(merged, "component", "left").select("content", F.coalesce("joined", "component").alias("component"))

    named = ids.join(placed, "content", "left").withColumn("component", F.coalesce("component", "content"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(names, "component").select("content", "component_id")
    found = signatures.select("doc_id", "n_shingles", "content").join(named, "content", "left")
    component_id = F.when(F.col("content").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component_id.alias("component_id"), F.col("doc_id").eqNullSafe(component_id).alias("kept"))
