"""Versioned snapshot tables on plain Parquet or CSV folders.

Each write goes to a new folder and is then recorded in an append-only commit
log, so a reader never sees a half-written table and a job never overwrites
the snapshot it is reading. Nothing is deleted: old versions stay until an
operator removes them. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampNTZType

from wellspring.operators.ids import max_id
from wellspring.operators.merge import last_per_key

COMMIT_SCHEMA = StructType(
    [
        StructField("version", LongType(), False),
        StructField("path", StringType(), False),
        StructField("format", StringType(), False),
        StructField("committed_at", TimestampNTZType(), False),
        StructField("watermark", TimestampNTZType(), True),
        StructField("stream_batch", LongType(), True),
        StructField("note", StringType(), True),
        StructField("adds", BooleanType(), True),
        StructField("key", StringType(), True),
    ]
)
CHANGED_IN = "_changed_in"  # version that wrote a changed row
MOST_CHANGES = 20  # versions of changed rows before the table is written as a whole again


def _is_missing_path(error: AnalysisException) -> bool:
    text = str(error)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text


@dataclass(frozen=True)
class Commit:
    version: int
    path: str
    format: str
    watermark: dt.datetime | None
    stream_batch: int | None
    earlier: tuple[str, ...] = ()  # folders whose rows this version adds to
    key: tuple[str, ...] = ()  # columns by which later folders replace rows of earlier ones


class SnapshotTable:
    """A named table under a warehouse folder, read at its latest committed version."""

    def __init__(self, spark: SparkSession, warehouse: str, name: str, file_format: str = "parquet"):
        self.spark = spark
        self.name = name
        self.path = f"{warehouse.rstrip('/')}/{name}"
        self.log_path = f"{self.path}/_commits"
        self.file_format = file_format
        self._known: Commit | None = None

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self.log_path)
        except AnalysisException as error:
            if _is_missing_path(error):
                return None
            raise

    def latest(self) -> Commit | None:
        """The latest committed version. It is read from the log once, then kept current by this
        object's own commits (one writer per table)."""
        if self._known is not None:
            return self._known
        log = self._log()
        if log is None:
            return None
        row = log.agg(F.max_by(F.struct(*log.columns), "version").alias("c")).first()
        if row is None or row["c"] is None:
            return None
        c = row["c"]
        earlier = ()
        if c["adds"]:
            whole = log.where("not coalesce(adds, false)").agg(F.max("version")).first()[0]
            rows = log.where((F.col("version") >= (whole or 0)) & (F.col("version") < c["version"])).orderBy("version").select("path").collect()  # one per commit
            earlier = tuple(r["path"] for r in rows)
        self._known = Commit(c["version"], c["path"], c["format"], c["watermark"], c["stream_batch"], earlier, tuple(c["key"].split(",")) if c["key"] else ())
        return self._known

    def read(self) -> DataFrame | None:
        commit = self.latest()
        if commit is None:
            return None
        if not commit.key:
            return self._read_paths([*commit.earlier, commit.path], commit.format)
        # Changes are few against the table: it is only filtered by their keys, and filters on key columns reach all scans.
        key = list(commit.key)
        whole = self._read_paths([commit.earlier[0]], commit.format)
        changes = self.spark.read.option("mergeSchema", True).parquet(*commit.earlier[1:], commit.path)
        # The rows of one version are unique on the key already.
        newest = (last_per_key(changes, key, CHANGED_IN) if len(commit.earlier) > 1 else changes).drop(CHANGED_IN)
        kept = whole.join(newest.select(*key), key, "left_anti").select(*whole.columns)
        return kept.unionByName(newest, allowMissingColumns=True)

    def largest(self, column: str) -> int:
        """The largest value that ``column`` has in the files of the latest version, replaced rows included."""
        commit = self.latest()
        return max(max_id(self._read_paths([path], commit.format), column) for path in (*commit.earlier, commit.path))

    def _read_paths(self, paths: list[str], file_format: str) -> DataFrame:
        if file_format == "csv":
            return self.spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(paths)
        return self.spark.read.parquet(*paths)

    def seed(self, path: str, watermark: dt.datetime | None = None, note: str = "seed") -> Commit:
        """Register an existing Parquet folder or file as the first version, without copying."""
        current = self.latest()
        if current is not None:
            return current
        return self._record(0, path, "parquet", watermark, None, note)

    def commit(
        self,
        df: DataFrame,
        *,
        watermark: dt.datetime | None = None,
        stream_batch: int | None = None,
        note: str | None = None,
        csv_options: dict[str, str] | None = None,
        parquet_options: dict[str, str] | None = None,
        partition_by: list[str] | None = None,
    ) -> Commit:
        """Write ``df`` as a new version, then record it in the log."""
        current = self.latest()
        version = 0 if current is None else current.version + 1
        folder = self._new_folder(version)
        if self.file_format == "csv":
            writer = df.write.option("header", True).option("escape", '"')
            for key, value in (csv_options or {}).items():
                writer = writer.option(key, value)
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.mode("errorifexists").csv(folder)
        else:
            writer = df.write.partitionBy(*partition_by) if partition_by else df.write
            writer.options(**(parquet_options or {})).mode("errorifexists").parquet(folder)
        return self._record(version, folder, self.file_format, watermark, stream_batch, note)

    def append(self, df: DataFrame, *, stream_batch: int | None = None, watermark: dt.datetime | None = None, note: str | None = None) -> Commit:
        """A new version that adds the rows of ``df`` which the table lacks; earlier rows are not written again.

        Used for quarantines, which accumulate across loads and micro-batches;
        appending the same rows twice changes nothing. A micro-batch is known by ``stream_batch``: a replayed one is
        skipped, so a stream adds its rows without reading those of earlier batches.
        """
        last = self.latest()
        if last is not None and stream_batch is not None:
            if last.stream_batch is None or last.stream_batch < stream_batch:
                folder = self._new_folder(last.version + 1)
                df.write.mode("errorifexists").parquet(folder)
                return self._record(last.version + 1, folder, "parquet", watermark, stream_batch, note, (*last.earlier, last.path))
            return last
        current = self.read()
        if current is None:
            return self.commit(df.distinct(), stream_batch=stream_batch, watermark=watermark, note=note)
        before = self.latest()
        folder = self._new_folder(before.version + 1)
        df.select(*current.columns).subtract(current).write.mode("errorifexists").parquet(folder)
        return self._record(before.version + 1, folder, "parquet", watermark, stream_batch, note, (*before.earlier, before.path))

    def change(self, rows: DataFrame, key: list[str], *, stream_batch: int | None = None, watermark: dt.datetime | None = None, note: str | None = None) -> Commit:
        """A new version in which ``rows``, unique on ``key``, replace those with the same key or come in addition.

        Only ``rows`` are written, so a load costs what it changes. After ``MOST_CHANGES`` such versions the whole table is written once.
        """
        before = self.latest()
        version = before.version + 1
        folder = self._new_folder(version)
        rows.withColumn(CHANGED_IN, F.lit(version)).repartitionByRange(*key).write.mode("errorifexists").parquet(folder)
        commit = self._record(version, folder, "parquet", watermark, stream_batch, note, (*before.earlier, before.path), tuple(key))
        if len(commit.earlier) > MOST_CHANGES:
            return self.commit(self.read(), stream_batch=stream_batch, watermark=watermark, note="all changes so far")
        return commit

    def _new_folder(self, version: int) -> str:
        return f"{self.path}/v{version:08d}-{uuid.uuid4().hex[:8]}"

    def _record(self, version, path, file_format, watermark, stream_batch, note, earlier=(), key=()) -> Commit:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = [(version, path, file_format, now, watermark, stream_batch, note, bool(earlier), ",".join(key) or None)]
        self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)
        self._known = Commit(version, path, file_format, watermark, stream_batch, earlier, key)
        return self._known
