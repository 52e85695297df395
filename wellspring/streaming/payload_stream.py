"""Continuous landing of arriving API payloads.

Each micro-batch is validated and flattened; rejected payloads go to a
reject table. A request key's landed records are replaced only by a valid
payload with a later fetch (ties to the larger payload id), so a late
payload with an older fetch changes nothing and the final state equals a
batch landing over all payloads. Batch ids recorded in each commit make a
replayed batch a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellspring.sources.payloads import LANDED_COLUMNS, parse_payloads, payload_errors, payload_records
from wellspring.sources.snapshots import SnapshotTable


def apply_payload_batch(landed: SnapshotTable, fetches: SnapshotTable, rejects: SnapshotTable, payloads: DataFrame, batch_id: int) -> None:
    """Land one micro-batch; a batch id already committed is skipped.

    ``fetches`` keeps the newest valid fetch of each request key, so one whose records all lack a
    number still holds back older fetches that arrive later.
    """
    last = landed.latest()
    if last is not None and last.stream_batch is not None and last.stream_batch >= batch_id:
        return
    parsed = parse_payloads(payloads)
    rejects.append(payload_errors(parsed), stream_batch=batch_id, note="rejected payloads")
    arrived = parsed.where(F.col("error").isNull()).select("request_key", "fetched_at", "payload_id")
    known = fetches.read()
    seen = arrived if known is None else known.unionByName(arrived)
    newest = seen.groupBy("request_key").agg(F.max(F.struct("fetched_at", "payload_id")).alias("fetch")).select("request_key", "fetch.*")
    # Committed first: a batch replayed after a failure between both commits finds the same newest fetches.
    fetches.commit(newest, stream_batch=batch_id, note="newest fetches")
    newest = fetches.read()
    merged = payload_records(parsed).select(*LANDED_COLUMNS)
    current = landed.read()
    if current is not None:
        merged = current.unionByName(merged)
    landed.commit(merged.join(newest, ["request_key", "payload_id"], "left_semi").select(*LANDED_COLUMNS), stream_batch=batch_id, note="stream batch")


def stream_series_payloads(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    landed: SnapshotTable,
    fetches: SnapshotTable,
    rejects: SnapshotTable,
    checkpoint_dir: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Run the stream until every arrived file is landed, then return the landed records."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: apply_payload_batch(landed, fetches, rejects, df, batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return landed.read()
