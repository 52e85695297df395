"""What each batch of the table loads changed: rows sent, new keys and keys that were stored already."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.operators.field_cleaning import clean_fields, clean_quotas
from wellspring.operators.series_cleaning import clean_series
from wellspring.operators.stored_rows import FIELD_KEY, constraint_violations, typed_field_rows
from wellspring.plans.loads import batch_violations
from wellspring.plans.series_views import BENCHMARK_SERIES, NATIONAL_PATTERN, quota_batch, with_delivery_order
from wellspring.session import checkpointed
from wellspring.sources.tables import FIELD_REPORTS, FIELD_STORE, QUOTA_REPORTS, SERIES_ROWS, read_reports, read_table

COUNTS = ["rows_upserted", "keys_inserted", "keys_replaced"]


def series_batches(lines: DataFrame) -> DataFrame:
    """Counts for every delivered price and national production file, loaded in order into empty tables.

    A key counts as inserted for the first file that keeps it and as replaced for all later ones, so no file has to be
    loaded in turn. Files of which cleaning keeps nothing count 0.
    """
    table = F.when(F.col("series_id") == BENCHMARK_SERIES, "brent_prices").when(F.col("series_id").rlike(NATIONAL_PATTERN), "national_production")
    lines = lines.withColumn("table_name", table).where("table_name is not null")
    files = lines.select("table_name", F.col("file_name").alias("batch")).distinct()
    kept = with_delivery_order(clean_series(lines.drop("table_name")))
    first = kept.groupBy("series_id", "period").agg(F.min_by("file_name", F.struct("_file_order", "line_id")).alias("batch"))
    # A file keeps a month once, so its rows are its keys.
    rows = kept.groupBy(F.col("file_name").alias("batch")).agg(F.count("*").alias("rows"))
    new = first.groupBy("batch").agg(F.count("*").alias("new"))
    found = files.join(rows, "batch", "left").join(new, "batch", "left").fillna(0, ["rows", "new"])
    return found.select("table_name", "batch", F.lit("loaded").alias("status"), F.col("rows").alias(COUNTS[0]), F.col("new").alias(COUNTS[1]), (F.col("rows") - F.col("new")).alias(COUNTS[2]))


def keyed_batch(table_name: str, batch: str, clean: DataFrame, key: list[str], stored: DataFrame | None, refused: bool) -> DataFrame:
    """Counts for one batch of clean rows against the keys that are ``stored`` already; all 0 if the load is refused."""
    keys = clean.groupBy(*key).agg(F.count("*").alias("rows"))
    if stored is None:
        keys = keys.withColumn("old", F.lit(False))
    else:
        keys = keys.join(stored.select(*key).distinct().withColumn("old", F.lit(True)), key, "left")
    old = F.coalesce(F.col("old"), F.lit(False))

    def counted(value: Column) -> Column:
        return F.lit(0).cast("long") if refused else F.coalesce(value, F.lit(0)).cast("long")

    one = keys.agg(F.sum("rows").alias("rows"), F.count_if(~old).alias("new"), F.count_if(old).alias("old"))
    return one.select(
        F.lit(table_name).alias("table_name"), F.lit(batch).alias("batch"), F.lit("failed" if refused else "loaded").alias("status"),
        *(counted(F.col(c)).alias(name) for c, name in zip(("rows", "new", "old"), COUNTS)),
    )


def load_batch_counts(series: DataFrame, quotas: DataFrame, reports: DataFrame, store: DataFrame) -> DataFrame:
    """One row per batch of the four loads, with the number of rows sent, keys inserted and keys replaced.

    Each price and production file is a batch, and so are all quota lines and all field lines. ``store`` is the field table
    before the load; the others start empty. A load that breaks a constraint is ``failed`` and changes nothing.
    """
    clean = checkpointed(clean_quotas(quotas))
    measures = {"quota_kbd": "_quota_source", "actual_kbd": "_actual_source"}
    quota_key = ["country_code", "quota_month"]
    refused = bool(batch_violations(quota_batch(clean), quota_key, quota_key, measures).take(1))
    quota = keyed_batch("opec_quotas", "quotas", clean, quota_key, None, refused)
    fields = checkpointed(clean_fields(reports))
    refused = bool(constraint_violations(typed_field_rows(fields)).take(1))
    field = keyed_batch("production_by_field", "fields", fields, FIELD_KEY, store, refused)
    return series_batches(series).unionByName(quota).unionByName(field)


def run_load_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_table(spark, data_dir, SERIES_ROWS), read_reports(spark, data_dir, QUOTA_REPORTS), read_reports(spark, data_dir, FIELD_REPORTS)
    return load_batch_counts(*tables, read_table(spark, data_dir, FIELD_STORE))
