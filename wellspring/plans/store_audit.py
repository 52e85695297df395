"""Stored field rows that are missing or out of date although their report lines had arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellspring.operators.field_cleaning import clean_fields
from wellspring.operators.stored_rows import FIELD_KEY, FIELD_UPDATE_COLUMNS, constraint_violations, distinct_lines, typed_columns
from wellspring.plans.loads import field_winners
from wellspring.session import checkpointed
from wellspring.sources.tables import FIELD_REPORTS, FIELD_STORE, read_reports, read_table


def stored_field_audit(reports: DataFrame, store: DataFrame) -> DataFrame:
    """One row per field and month that the table lacks or holds with other values than its latest report line.

    An incremental load reads only lines received after the last one, so a line it missed stays missed. Lines count up to the
    table's newest ``created_at``; later ones are for the next load. Lines that break a constraint of the table don't count.
    Upserting the listed lines empties the list.
    """
    loaded = store.agg(F.max("created_at")).first()[0]
    due = reports.where(F.col("received_at") <= F.lit(loaded and str(loaded)).cast("timestamp_ntz"))
    typed = checkpointed(typed_columns(clean_fields(distinct_lines(due))))
    accepted = typed.join(constraint_violations(typed).select("line_id").distinct(), "line_id", "left_anti")
    pairs = field_winners(accepted).alias("due").join(store.alias("stored"), FIELD_KEY, "left")
    missing = F.col("stored.id").isNull()
    changed = F.concat_ws(",", *[F.when(~F.col(f"due.{c}").eqNullSafe(F.col(f"stored.{c}")), F.lit(c)) for c in FIELD_UPDATE_COLUMNS])
    return pairs.select(
        *FIELD_KEY,
        F.when(missing, "missing").otherwise("outdated").alias("status"),
        "due.line_id",
        F.col("stored.production_kbd").alias("stored_production_kbd"),
        F.col("due.production_kbd").alias("due_production_kbd"),
        F.when(~missing, changed).alias("changed"),
    ).where("status = 'missing' or changed != ''")


def run_stored_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_field_audit(read_reports(spark, data_dir, FIELD_REPORTS), read_table(spark, data_dir, FIELD_STORE))
