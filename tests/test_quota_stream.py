"""The quota stream equals one load of all lines, however they are split, also after a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from frames import compare
from wellspring.operators.field_cleaning import clean_quotas
from wellspring.plans.series_views import quota_batch
from wellspring.sources.snapshots import SnapshotTable
from wellspring.streaming.quota_stream import stream_quota_reports

VALUES = ["country_code", "quota_month", "quota_kbd", "actual_kbd"]


@pytest.mark.parametrize("folder, parts, files_per_batch", [("sf0.001", 3, 1), ("odd", 5, 2)])
def test_stream_equals_one_load(spark, data_root, tmp_path, folder, parts, files_per_batch):
    reports = spark.read.parquet(os.path.join(data_root, folder, "quota_reports.parquet"))
    some = reports.limit(2).select(*(F.lit("250000000").alias(c) if c == "actual_kbd" else (F.col(c) + 10**9).alias(c) if c == "line_id" else F.col(c) for c in reports.columns))
    changes, quarantine = SnapshotTable(spark, str(tmp_path), "changes"), SnapshotTable(spark, str(tmp_path), "quarantine")
    arrivals, ids = f"{tmp_path}/arrivals", {}
    # Later lines may arrive first: lines are dealt out by hash.
    for part in range(parts):
        reports.where(F.pmod(F.xxhash64("line_id"), F.lit(parts)) == part).union(some.limit(0 if part else 2)).coalesce(1).write.mode("append").parquet(arrivals)
        if part != 1:
            stored = stream_quota_reports(spark, arrivals, reports.schema, changes, quarantine, f"{tmp_path}/checkpoint", files_per_batch).toPandas()
            now = {(r.country_code, r.quota_month): (r.id, r.created_at) for r in stored.itertuples()}
            assert all(now[key] == kept for key, kept in ids.items()) and stored["id"].is_unique
            ids = now
    assert not compare(stored[VALUES], quota_batch(clean_quotas(reports)).toPandas()[VALUES], VALUES)
    assert stored.columns.tolist() == [*VALUES, "source", "id", "created_at"]
    assert {r["reason"] for r in quarantine.read().collect()} == {"actual_kbd overflow"}
    version = changes.latest().version
    stream_quota_reports(spark, arrivals, reports.schema, changes, quarantine, f"{tmp_path}/checkpoint")
    changes.append(spark.createDataFrame([], changes.read().schema), stream_batch=changes.latest().stream_batch)  # a replayed batch
    assert changes.latest().version == version
