"""Keyed upsert of a batch into a stored table.

Parquet has no MERGE, so the merge is set-based: the batch is reduced to one
winner per key by an aggregation (combined map-side, so a hot key collapses
before the shuffle), then joined to the target with a full outer join. A
matched row takes every update column from the winner, NULL included; id and
created_at survive a match; new keys get dense ids above the stored maximum.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.session import checkpointed

from wellspring.operators.ids import assign_dense_ids, max_id


def last_per_key(batch: DataFrame, key_cols: list[str], order_col: str) -> DataFrame:
    """The row with the largest ``order_col`` for every key."""
    others = [c for c in batch.columns if c not in key_cols]
    return (
        batch.groupBy(*key_cols)
        .agg(F.max_by(F.struct(*others), F.col(order_col)).alias("_w"))
        .select(*key_cols, "_w.*")
    )


def rows_touched(target: DataFrame, winners: DataFrame, column: str) -> DataFrame:
    """The target's rows whose ``column`` value occurs in the batch.

    For a column with few values, such as the month: they are listed in the filter, so that it reaches the scan.
    """
    values = [r[0] for r in winners.select(column).distinct().collect()]  # one per month
    return target.where(F.col(column).isin(values))


def upsert(
    target: DataFrame,
    winners: DataFrame,
    *,
    key_cols: list[str],
    update_cols: list[str],
    source: str,
    load_ts: dt.datetime,
    derived: dict[str, Callable[[], Column]] | None = None,
    order_col: str | None = None,
    base_id: int | None = None,
    only_changes: bool = False,
) -> DataFrame:
    """Merge ``winners`` (unique on ``key_cols``) into ``target``; returns target's columns.

    ``target`` holds ``id``, ``source`` and ``created_at`` besides keys and update
    columns; pass an empty frame for a new table. ``derived`` recomputes columns
    (such as shut-in) from the merged values of changed rows. With ``order_col``
    (held by both sides) an update applies only when the batch row is later than
    the stored one, which makes the result independent of batch boundaries.
    New ids follow ``base_id``, by default the largest id of ``target``. With
    ``only_changes`` the result holds the new rows and those that the batch gives other values.
    """
    base_id = max_id(target) if base_id is None else base_id
    derived = derived or {}
    columns = target.columns
    tracked = [order_col] if order_col else []
    b = winners.select(*key_cols, *update_cols, *tracked).withColumn("_b", F.lit(True))
    t = target.withColumn("_t", F.lit(True))
    j = t.alias("t").join(b.alias("b"), key_cols, "full_outer")
    compared = [*update_cols, *tracked, *derived, "source"]
    has_t = F.coalesce(F.col("t._t"), F.lit(False))
    apply = F.coalesce(F.col("b._b"), F.lit(False))
    if order_col:
        apply = apply & (F.col(f"t.{order_col}").isNull() | (F.col(f"b.{order_col}") > F.col(f"t.{order_col}")))
    picked = {c: F.when(apply, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")) for c in update_cols + tracked}
    merged = j.select(
        *key_cols,
        *[picked[c].alias(c) if c in picked else F.col(f"t.{c}").alias(c) for c in columns if c not in key_cols],
        has_t.alias("_t"),
        apply.alias("_apply"),
        F.struct(*[F.col(f"t.{c}").alias(c) for c in compared]).alias("_before"),
    )
    for name, expr in derived.items():
        merged = merged.withColumn(name, F.when(F.col("_apply"), expr()).otherwise(F.col(name)))
    merged = merged.withColumn("source", F.when(F.col("_apply"), F.lit(source)).otherwise(F.col("source")))
    if only_changes:
        same = F.struct(*compared).eqNullSafe(F.col("_before"))
        merged = merged.where(~F.col("_t") | (F.col("_apply") & ~same))
    # Both the matched and the new rows come from this join: write it once to the
    # checkpoint folder so the batch and the target are each read a single time.
    merged = checkpointed(merged.drop("_apply", "_before"))
    existing = merged.where(F.col("_t")).select(*columns)
    fresh = merged.where(~F.col("_t")).drop("id", "_t").withColumn("created_at", F.lit(str(load_ts)).cast("timestamp_ntz"))
    return existing.unionByName(assign_dense_ids(fresh, key_cols, base_id).select(*columns))
