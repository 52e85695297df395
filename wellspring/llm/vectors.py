"""Shared steps of the operators on embeddings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """True for vectors that are not null or empty and hold finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64) if len(vectors) else np.empty((0, 0))


def block_pairs(rows: DataFrame, keys: list[str], block: int, row: str) -> DataFrame:
    """``rows`` with ``block``, ``low`` and ``high``, so that grouping by keys, low and high joins any two rows of a key.

    A key's rows are dealt into blocks of about ``block`` rows by a hash; each row goes to every pair of
    blocks that its own is in. No group then holds more than two blocks, however many rows a key has.
    """
    sizes = rows.groupBy(*keys).agg((F.floor((F.count("*") - 1) / block) + 1).cast("int").alias("blocks")).select(*(F.col(k).alias(f"{k}_of") for k in keys), "blocks")
    same = F.lit(True)
    for k in keys:
        same = same & (F.col(k) == F.col(f"{k}_of"))
    dealt = rows.join(sizes, same).withColumn("block", F.pmod(F.xxhash64(row), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).select(*rows.columns, "block", "low", "high")
