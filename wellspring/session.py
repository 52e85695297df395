"""Session settings and the shared storage folder.

Stored tables, quarantines, exports and stream checkpoints live under the
folder the cluster names as its checkpoint directory (``spark.checkpoint.dir``),
so they survive the loss of any executor.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Turn on adaptive execution and skew-join splitting, and pin the time zone."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables: the folder named by ``spark.checkpoint.dir``.

    The configured folder is used as is, so stored tables outlive one
    application (Spark's own checkpoints go to a per-application subfolder).
    Without that setting, a checkpoint directory set on the context is used.
    On a local master with neither, a fresh local folder is created and
    registered; a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stored-table jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wellspring-"))
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where one result feeds several writes or aggregations, so the input
    is read and parsed once; the files survive the loss of any executor.
    """
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Version of the stored-table layout; a new layout starts new tables instead of merging into old ones.
WAREHOUSE_LAYOUT = "layout1"


def warehouse_path(spark: SparkSession, data_dir: str) -> str:
    """Folder holding the stored tables derived from one input data folder."""
    place = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{storage_root(spark)}/wellspring/{WAREHOUSE_LAYOUT}/{tag}"
