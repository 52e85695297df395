"""Near-duplicate embeddings from a forest of random-projection trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.llm.components import connected_components
from wellspring.llm.vectors import block_pairs, matrix, usable
from wellspring.session import checkpointed

TREES = 6
LEAF = 1000  # vectors that a leaf should hold, without spill
SAMPLE = 20_000  # vectors from which the split points are taken
BLOCK = 4000
STRIPE = 512


@dataclass(frozen=True)
class Tree:
    """A full binary tree: node i has children 2i+1 and 2i+2, a direction and a split point."""

    depth: int
    directions: np.ndarray
    splits: np.ndarray

    def leaves(self, vectors: np.ndarray, spill: float) -> tuple[np.ndarray, np.ndarray]:
        """(vector, leaf) for every leaf a vector reaches; nearer than ``spill`` to a split it goes both ways."""
        at, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        for _ in range(self.depth):
            side = np.einsum("ij,ij->i", vectors[at], self.directions[node]) - self.splits[node]
            left, right = side < spill, side >= -spill
            at, node = np.concatenate([at[left], at[right]]), np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
        return at, node


def grow_tree(sample: np.ndarray, depth: int, seed: int) -> Tree:
    """Split at the median of the sample's projections on a random direction, again and again."""
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(2**depth - 1, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    splits, node = np.zeros(2**depth - 1), np.zeros(len(sample), np.int64)
    for level in range(depth):
        for i in range(2**level - 1, 2 ** (level + 1) - 1):
            here = node == i
            if here.any():
                side = sample[here] @ directions[i]
                splits[i] = np.median(side)
                node[here] = 2 * i + 1 + (side >= splits[i])
    return Tree(depth, directions, splits)


def local_groups(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Component of each unit vector (its smallest index) over links of at least ``threshold``.

    Each round joins every vector with the lowest other component it links to and ends when
    none is left, so memory is a stripe of the similarity matrix.
    """
    label = np.arange(len(vectors))
    while True:
        target = label.copy()
        for i in range(0, len(vectors), STRIPE):
            linked = vectors[i : i + STRIPE] @ vectors.T >= threshold
            target[i : i + STRIPE] = np.minimum(target[i : i + STRIPE], np.where(linked, label, len(vectors)).min(axis=1))
        if (target == label).all():
            return label
        lowest = np.arange(len(vectors))
        np.minimum.at(lowest, label, target)  # the lowest neighbour of each component
        while (lowest[lowest] != lowest).any():
            lowest = lowest[lowest]
        label = lowest[label]


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, trees: int = TREES) -> DataFrame:
    """Link embeddings whose cosine is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest vec_id
    reachable) and ``kept`` (vec_id = component_id), one row per input row.

    Vectors meet in the leaves of several trees of random splits. Near a split they go both ways: the margin is the
    standard deviation that a random direction gives the difference of two vectors at the threshold, which a linked pair
    exceeds at few splits, and hardly ever in all trees. Components are joined over all leaves. As linked vectors share a
    component, links are then counted exactly within components. Leaves and components are compared in blocks, so
    none is too large for a task.

    Vectors that are null, empty, zero or hold null or non-finite components link with nothing. Rows that repeat a vec_id
    are vectors of their own.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), F.monotonically_increasing_id().alias("row"))
    rows = checkpointed(rows)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    units = rows.where(usable("vector")).withColumn("length", length).where("length > 0").select("row", F.transform("vector", lambda x: x / F.col("length")).alias("vector"))
    count = units.count()
    if not count:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    sample = matrix(units.orderBy(F.xxhash64("row")).limit(SAMPLE).toPandas()["vector"])
    depth = min(max(0, int(np.ceil(np.log2(count / LEAF)))), 10)
    forest = [grow_tree(sample, depth, seed) for seed in range(trees)]
    spill = float(np.sqrt((2 - 2 * threshold) / sample.shape[1]))
    shared = units.sparkSession.sparkContext.broadcast(forest)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = matrix(batch["vector"])
            for t, tree in enumerate(shared.value if len(found) else []):
                at, leaf = tree.leaves(found, spill)
                yield pd.DataFrame({"leaf": leaf * trees + t, "row": batch["row"].to_numpy()[at], "vector": list(found[at].astype(np.float32))})

    def join_leaf(group: pd.DataFrame) -> pd.DataFrame:
        found, ids = matrix(group["vector"]), group["row"].to_numpy()
        label = local_groups(found, threshold - 1e-6)  # single precision; confirmed below
        joined = np.flatnonzero(label != np.arange(len(label)))
        return pd.DataFrame({"a": ids[joined], "b": ids[label[joined]]})

    placed = checkpointed(units.mapInPandas(place, "leaf long, row long, vector array<float>"))
    edges = block_pairs(placed, ["leaf"], BLOCK, "row").groupBy("leaf", "low", "high").applyInPandas(join_leaf, "a long, b long")
    groups = connected_components(edges, "a", "b").withColumnRenamed("node", "row")

    def links(group: pd.DataFrame) -> pd.DataFrame:
        """Links of each vector within a pair of blocks, and its component over exact links."""
        found, ids, block = matrix(group["vector"]), group["row"].to_numpy(), group["block"].to_numpy()
        one = group["low"].iat[0] == group["high"].iat[0]
        counts = np.zeros(len(ids), np.int64)
        for i in range(0, len(found), STRIPE):
            linked = found[i : i + STRIPE] @ found.T >= threshold
            counted = linked if one else linked & (block[i : i + STRIPE, None] != block)
            counts[i : i + STRIPE] = counted.sum(axis=1)
        return pd.DataFrame({"row": ids, "n": counts - one, "b": ids[local_groups(found, threshold)]})

    members = units.join(groups, "row")
    linked = checkpointed(block_pairs(members, ["component"], BLOCK, "row").groupBy("component", "low", "high").applyInPandas(links, "row long, n long, b long"))
    counts = linked.groupBy("row").agg(F.sum("n").alias("n"))
    exact = connected_components(linked, "row", "b").withColumnRenamed("node", "row")
    named = exact.join(rows.select("row", "vec_id"), "row")
    names = named.groupBy("component").agg(F.min("vec_id").alias("name"))
    named = named.join(names, "component").select("row", "name")
    component = F.coalesce("name", "vec_id")
    out = rows.select("row", "vec_id").join(counts, "row", "left").join(named, "row", "left")
    return out.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
