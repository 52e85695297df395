"""Exact top-k search by inner product as a Voronoi join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.llm.vectors import matrix, usable
from wellspring.session import checkpointed

PIVOTS = 8
SAMPLE = 4000  # vectors that pivots and first bounds are taken from
QUERY_BLOCK, DATA_BLOCK = 2000, 10_000


def nearest_pivot(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return ((pivots**2).sum(axis=1) - 2 * vectors @ pivots.T).argmin(axis=1)


def spread_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Pivots far from each other: each is the sample vector farthest from those before it."""
    chosen = [0]
    distance = ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def best_of(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k best rows for each query by (score, smaller id), among rows of other ids."""
    parts = []
    for i in range(0, len(queries), 256):
        scores = queries[i : i + 256] @ data.T
        scores[query_ids[i : i + 256, None] == ids] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k, None] if k < len(ids) else -np.inf
        q, x = np.nonzero((scores >= least) & (scores > -np.inf))
        order = np.lexsort((ids[x], -scores[q, x], q))
        q, x = q[order], x[order]
        first = np.searchsorted(q, q)
        top = np.arange(len(q)) - first < k
        q, x = q[top], x[top]
        parts.append(pd.DataFrame({"query_id": query_ids[i + q], "vec_id": ids[x], "score": scores[q, x].astype(np.int64)}))
    return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k highest inner products.

    Both inputs have ``vec_id`` and ``vector``, an array of whole numbers as doubles; sums up to 2^53 are exact. Ties
    go to the smaller vec_id; rows with a query's own id are not its candidates.

    Queries and data are grouped by their nearest pivots. A summary of each query group, its radius r around pivot
    p and the least k-th score t that its queries reach on a sample, bounds what can matter to it: a data
    vector x joins the group only if p.x + r|x| >= t. Within a group, blocks of queries and data are solved locally and their
    best merged. All vectors must have one length; a query without candidates has no rows.
    """
    spark = vectors.sparkSession
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    points, point_ids = matrix(sample["vector"]), sample["vec_id"].to_numpy()
    pivots = spread_pivots(points, PIVOTS)
    shared = spark.sparkContext.broadcast((pivots, points, point_ids))

    def group_queries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pivots, points, point_ids = shared.value
        for batch in batches:
            if batch.empty:
                continue
            found, ids = matrix(batch["vector"]), batch["vec_id"].to_numpy()
            cell = nearest_pivot(found, pivots)
            least = np.full(len(ids), -np.inf)
            for i in range(0, len(ids), 256):
                scores = found[i : i + 256] @ points.T
                scores[ids[i : i + 256, None] == point_ids] = -np.inf
                if k <= len(point_ids):
                    least[i : i + 256] = np.partition(scores, -k, axis=1)[:, -k]
            yield pd.DataFrame({"vec_id": ids, "vector": batch["vector"], "cell": cell, "radius": np.linalg.norm(found - pivots[cell], axis=1), "least": least})

    grouped = checkpointed(queries.select("vec_id", "vector").mapInPandas(group_queries, "vec_id long, vector array<double>, cell int, radius double, least double"))
    summary = grouped.groupBy("cell").agg(F.max("radius").alias("radius"), F.min("least").alias("least"), F.count("*").alias("queries")).collect()
    bounds = [(s["cell"], s["radius"], s["least"]) for s in summary]  # one row per pivot at most

    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pivots = shared.value[0]
        for batch in batches:
            if batch.empty:
                continue
            found = matrix(batch["vector"])
            norms, along = np.linalg.norm(found, axis=1), found @ pivots.T
            for cell, radius, least in bounds:
                needed = along[:, cell] + radius * norms >= least - 1e-6 * (1 + abs(least))
                yield batch[needed].assign(cell=cell)

    data = checkpointed(vectors.select("vec_id", "vector").mapInPandas(reach, "vec_id long, vector array<double>, cell int"))
    blocks = data.groupBy("cell").agg((F.floor((F.count("*") - 1) / DATA_BLOCK) + 1).cast("int").alias("data_blocks"))
    parts = {s["cell"]: -(-s["queries"] // QUERY_BLOCK) for s in summary}
    query_blocks = F.coalesce(*(F.when(F.col("cell") == c, F.lit(n)) for c, n in parts.items()), F.lit(1)) if parts else F.lit(1)
    left = grouped.join(blocks, "cell").withColumn("query_block", F.pmod(F.xxhash64("vec_id"), query_blocks).cast("int"))
    left = left.withColumn("data_block", F.explode(F.sequence(F.lit(0), F.col("data_blocks") - 1)))
    right = data.join(blocks, "cell").withColumn("data_block", F.pmod(F.xxhash64("vec_id"), F.col("data_blocks")).cast("int"))
    right = right.withColumn("query_block", F.explode(F.sequence(F.lit(0), query_blocks - 1)))

    def solve(some: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if some.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_of(matrix(some["vector"]), some["vec_id"].to_numpy(), matrix(rows["vector"]), rows["vec_id"].to_numpy(), k)

    keys = ["cell", "query_block", "data_block"]
    best = left.select(*keys, "vec_id", "vector").groupBy(*keys).cogroup(right.select(*keys, "vec_id", "vector").groupBy(*keys)).applyInPandas(solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``, each component x as floor(scale * x); unusable vectors are left out."""
    kept = embeddings.where(usable("embedding") & F.col("vec_id").isNotNull())
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
