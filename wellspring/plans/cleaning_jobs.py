"""Cleaning jobs: clean files, quarantines and printed summaries, one runner per query.

Each job writes its output as a new snapshot version under the warehouse of
its data folder, so a rerun replaces what readers see without deleting files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.functions.dates import normalize_month, parse_period
from wellspring.functions.numeric import coerce_numeric
from wellspring.functions.text import clean_name, clean_reason_staged, clean_reason_stored
from wellspring.operators import field_cleaning as fc
from wellspring.operators import series_cleaning as sc
from wellspring.operators.headers import MissingColumns, REQUIRED_COLUMNS, missing_columns, normalize_headers
from wellspring.operators.stored_rows import constraint_violations, distinct_lines, shut_in_both, spread_lines, typed_columns, typed_tables
from wellspring.session import checkpointed, warehouse_path
from wellspring.sources.csv_files import write_csv_options
from wellspring.sources.snapshots import SnapshotTable
from wellspring.sources.tables import FIELD_REPORTS, QUOTA_REPORTS, SERIES_ROWS, read_reports, read_table

log = logging.getLogger(__name__)


def _table(spark: SparkSession, data_dir: str, name: str, file_format: str = "parquet") -> SnapshotTable:
    return SnapshotTable(spark, warehouse_path(spark, data_dir), name, file_format)


def report(title: str, df: DataFrame) -> list[dict]:
    """Log a small summary frame (one row per file or country at most) and return its rows."""
    rows = [r.asDict() for r in df.collect()]
    for r in rows:
        log.info("%s: %s", title, r)
    return rows


# --- per-column views of the raw tables -----------------------------------------------------


def run_parse_period(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, SERIES_ROWS)
    return rows.select("line_id", "period", parse_period("period").alias("period_date"))


def run_normalize_month(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = read_table(spark, data_dir, FIELD_REPORTS).select(
        F.lit("field_reports").alias("table_name"), "line_id", F.col("production_month").alias("month_text")
    )
    quotas = read_table(spark, data_dir, QUOTA_REPORTS).select(
        F.lit("quota_reports").alias("table_name"), "line_id", F.col("quota_month").alias("month_text")
    )
    # Copies of a line share every column, so one row per line_id is exact.
    return fields.dropDuplicates(["line_id"]).unionByName(quotas).withColumn("month", normalize_month("month_text"))


def run_coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FIELD_REPORTS).dropDuplicates(["line_id"]).select(
        "line_id",
        F.col("production_kbd").alias("production_text"),
        coerce_numeric("production_kbd").alias("production_value"),
        F.col("nameplate_kbd").alias("nameplate_text"),
        coerce_numeric("nameplate_kbd").alias("nameplate_value"),
    )


def run_clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FIELD_REPORTS).dropDuplicates(["line_id"]).select(
        "line_id", *[clean_name(c).alias(c) for c in ("field_name", "operator", "crude_grade")]
    )


def run_clean_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FIELD_REPORTS).dropDuplicates(["line_id"]).select(
        "line_id",
        clean_reason_staged("shut_in_reason").alias("staged_reason"),
        clean_reason_stored("shut_in_reason").alias("stored_reason"),
    )


def run_require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required columns absent from each report table after header normalisation: none, or it raises naming them.

    Only the tables' schemas are read.
    """
    missing = []
    for table in REQUIRED_COLUMNS:
        df = normalize_headers(read_table(spark, data_dir, table))
        missing += [(table, c) for c in missing_columns(df, table)]
    if missing:
        raise MissingColumns(", ".join(dict.fromkeys(t for t, _ in missing)), [f"{t}.{c}" for t, c in missing])
    return spark.createDataFrame(missing, "table_name string, column_name string")


# --- series files ------------------------------------------------------------------------


def clean_series_job(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean every delivered file, write one clean CSV per raw file and the rejected lines.

    Returns (kept rows, audit per file, rejected lines).
    """
    cleaned = sc.clean_series_lines(read_table(spark, data_dir, SERIES_ROWS), checkpoint=True)
    kept = checkpointed(cleaned.kept)
    _table(spark, data_dir, "clean_series", "csv").commit(
        kept.repartition("file_name").sortWithinPartitions("file_name", "period"), partition_by=["file_name"], csv_options=write_csv_options()
    )
    _table(spark, data_dir, "series_rejects").commit(cleaned.rejected)
    audit = _table(spark, data_dir, "series_audit")
    audit.commit(sc.cleaning_audit(cleaned))
    return kept, audit.read(), cleaned.rejected


def run_clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    kept, _, _ = clean_series_job(spark, data_dir)
    return kept.orderBy("file_name", "period")


def run_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per file; the rejected lines with their reasons are written beside them."""
    cleaned = sc.clean_series_lines(read_table(spark, data_dir, SERIES_ROWS), checkpoint=True)
    _table(spark, data_dir, "series_rejects").commit(cleaned.rejected)
    return sc.cleaning_audit(cleaned)


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejected series lines with their first failure, as returned beside the audit."""
    return sc.clean_series_lines(read_table(spark, data_dir, SERIES_ROWS)).rejected


def run_series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.series_profile(sc.clean_series(read_table(spark, data_dir, SERIES_ROWS)))


# --- field and quota reports ---------------------------------------------------------------


def clean_fields_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.clean_fields(read_reports(spark, data_dir, FIELD_REPORTS))


def distinct_fields_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows, one per line_id."""
    return fc.clean_fields(distinct_lines(read_reports(spark, data_dir, FIELD_REPORTS)))


def clean_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the headered clean field file as a new version and report the field summary."""
    clean = checkpointed(clean_fields_plan(spark, data_dir))
    _table(spark, data_dir, "clean_fields", "csv").commit(clean, csv_options=write_csv_options())
    report("field summary", fc.field_summary(clean))
    return clean


def run_clean_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_fields_job(spark, data_dir)


def run_field_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dropped lines, also written to the field quarantine table."""
    quarantine = _table(spark, data_dir, "field_quarantine")
    quarantine.commit(fc.field_rejects(read_reports(spark, data_dir, FIELD_REPORTS)))
    return quarantine.read()


def run_field_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.field_summary(clean_fields_plan(spark, data_dir))


def run_field_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.field_revisions(clean_fields_plan(spark, data_dir))


def run_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.revision_audit(fc.clean_fields(spread_lines(read_reports(spark, data_dir, FIELD_REPORTS)), keep=("report_file",)))


def clean_quotas_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.clean_quotas(read_reports(spark, data_dir, QUOTA_REPORTS))


def run_clean_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the headered clean quota file as a new version and report the quota summary."""
    clean = clean_quotas_plan(spark, data_dir)
    _table(spark, data_dir, "clean_quotas", "csv").commit(clean, csv_options=write_csv_options())
    report("quota summary", fc.quota_summary(clean))
    return clean


def run_quota_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.quota_summary(clean_quotas_plan(spark, data_dir))


def run_typed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_tables(distinct_fields_plan(spark, data_dir))


def run_shut_in_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return shut_in_both(distinct_fields_plan(spark, data_dir))


def run_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraint_violations(typed_columns(distinct_fields_plan(spark, data_dir)))


CLEAN_FIELDS_SCHEMA = (
    "line_id bigint, production_month date, field_name string, operator string, crude_grade string, "
    "production_kbd double, nameplate_kbd double, shut_in_kbd double, shut_in_reason string"
)


def run_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean field rows as a headered CSV version and return that folder read back."""
    from pyspark.sql.types import _parse_datatype_string

    from wellspring.sources.csv_files import read_clean_csv

    clean = fc.clean_fields(spread_lines(read_reports(spark, data_dir, FIELD_REPORTS)))
    commit = _table(spark, data_dir, "clean_fields_export", "csv").commit(clean, csv_options=write_csv_options())
    return read_clean_csv(spark, commit.path, _parse_datatype_string(CLEAN_FIELDS_SCHEMA))
