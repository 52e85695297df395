"""Continuous application of arriving quota report lines to the stored quota table.

The winning line of each country and month is kept in the stream's own state, so
a micro-batch writes only the keys that it touches and never reads what
is stored. The stored table is the newest change of every key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellspring.operators.field_cleaning import clean_quotas
from wellspring.operators.merge import last_per_key
from wellspring.plans.loads import now_utc
from wellspring.plans.series_views import QUOTA_SOURCE, typed_quotas
from wellspring.sources.snapshots import SnapshotTable

QUOTA_KEY = ["country_code", "quota_month"]


def _misfit() -> Column:
    """Names the first measure that is too large for its column; NULL if both fit."""
    too_large = [F.when(F.col(source).isNotNull() & F.col(c).isNull(), f"{c} overflow") for c, source in (("quota_kbd", "_quota_source"), ("actual_kbd", "_actual_source"))]
    return F.coalesce(*too_large)


def winning_quotas(lines: DataFrame) -> DataFrame:
    """The stored row of each key: the measures of its last line that fits, NULLs included."""
    fitting = typed_quotas(clean_quotas(lines)).where(_misfit().isNull())
    won = fitting.groupBy(*QUOTA_KEY).agg(F.max_by(F.struct("quota_kbd", "actual_kbd"), "line_id").alias("last"), F.max("line_id").alias("last_line_id"))
    return won.select(*QUOTA_KEY, "last.*", F.lit(QUOTA_SOURCE).alias("source"), F.xxhash64(*QUOTA_KEY).alias("id"), "last_line_id")


def stored_quotas(changes: SnapshotTable) -> DataFrame:
    """The stored quota table: one row per country and month, created when the first of its changes was written."""
    rows = changes.read()
    created = rows.groupBy(*QUOTA_KEY).agg(F.min("written_at").alias("created_at"))
    return last_per_key(rows.drop("written_at"), QUOTA_KEY, "last_line_id").drop("last_line_id").join(created, QUOTA_KEY)


def _writer(table: SnapshotTable) -> Callable[[DataFrame, int], None]:
    def write(rows: DataFrame, batch: int) -> None:
        table.append(rows.withColumn("written_at", F.lit(str(now_utc())).cast("timestamp_ntz")), stream_batch=batch, note="stream batch")

    return write


def stream_quota_reports(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    changes: SnapshotTable,
    quarantine: SnapshotTable,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Apply every file that has arrived and return the stored quota table.

    Lines with a measure of 10^8 or more go to ``quarantine`` (line_id, reason). Both streams resume after the last
    file they finished, and a micro-batch that is replayed after a failure is not written again.
    """
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    set_aside = typed_quotas(clean_quotas(lines)).select("line_id", _misfit().alias("reason")).where("reason is not null")
    for rows, table, mode in ((winning_quotas(lines), changes, "update"), (set_aside, quarantine, "append")):
        stream = rows.writeStream.outputMode(mode).option("checkpointLocation", f"{checkpoint_dir}/{table.name}")
        stream.foreachBatch(_writer(table)).trigger(availableNow=True).start().awaitTermination()
    return stored_quotas(changes)
