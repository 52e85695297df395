"""Dense, deterministic 64-bit ids for new keys, assigned without a single-task sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.session import checkpointed

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def assign_dense_ids(keys: DataFrame, key_cols: list[str], base: int, id_col: str = "id") -> DataFrame:
    """Give each row of ``keys`` (unique on ``key_cols``) the id ``base + rank``.

    The rank is the row's position in key order, so a rerun over the same keys
    gives the same ids. Keys are range-partitioned and sorted in parallel; only
    the per-partition row counts (one row per partition) are combined, then
    broadcast back. The ranked keys are checkpointed to the shared checkpoint
    folder so both uses see the same partitioning.
    """
    ranked = checkpointed(
        keys.repartitionByRange(*key_cols).sortWithinPartitions(*key_cols).withColumn("_mid", F.monotonically_increasing_id())
    )
    ranked = ranked.withColumn("_part", F.shiftright("_mid", _POSITION_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    counts = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this unpartitioned window is small by construction.
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_part", "_offset")
    return (
        ranked.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, F.lit(base) + F.col("_offset") + F.col("_pos") + F.lit(1))
        .drop("_mid", "_part", "_pos", "_offset")
    )


def max_id(df: DataFrame | None, id_col: str = "id") -> int:
    """Largest id in a stored table, 0 when it is empty or absent."""
    if df is None:
        return 0
    row = df.agg(F.max(id_col).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0
