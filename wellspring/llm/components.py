"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellspring.session import checkpointed


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node with an edge to another.

    Alternates large-star and small-star steps: every node's larger neighbours,
    then its smaller ones, are pointed at the smallest node next to it. Edges
    never outnumber the input, a chain of n nodes needs about log(n) rounds, and
    each round is written to the checkpoint folder. Loops and nulls are ignored.
    """
    pairs = checkpointed(
        edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low")))
        .distinct()
    )
    state = _state(pairs)
    while state[0]:
        both = pairs.union(pairs.select("low", "high")).toDF("node", "other")
        nearest = both.groupBy("node").agg(F.min("other").alias("low"))
        large = both.join(nearest, "node").where(F.col("other") > F.col("node"))
        large = large.select(F.col("other").alias("high"), F.least("node", "low").alias("low")).distinct()
        smallest = large.groupBy("high").agg(F.min("low").alias("root"))
        rest = large.join(smallest, "high").where(F.col("low") != F.col("root")).select(F.col("low").alias("high"), F.col("root").alias("low"))
        pairs = checkpointed(rest.union(smallest).distinct())
        before, state = state, _state(pairs)
        if state == before:
            break
    roots = pairs.select(F.col("low").alias("node")).distinct()
    return pairs.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
