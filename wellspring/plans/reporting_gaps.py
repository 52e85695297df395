"""Months without a usable production report, for chasing the operators of the fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.functions.text import clean_name, composed
from wellspring.operators.field_cleaning import classify_field_lines
from wellspring.operators.stored_rows import spread_lines
from wellspring.sources.tables import FIELD_REPORTS, read_reports


def reporting_gaps(reports: DataFrame) -> DataFrame:
    """One row per run of calendar months inside a field's span without any surviving report line.

    ``months_rejected`` counts the run's months that were reported, but only with a missing, unreadable or implausible
    production. Names are composed first, so that both spellings of an accented letter are one field.

    All windows share one sort, in which the usable lines of a month come first. It spills, so that memory doesn't grow
    with the number of fields as tables of their months would.
    """
    lines = classify_field_lines(spread_lines(reports).withColumn("field_name", composed("field_name")))
    usable = F.col("reason").isNull()
    dropped = F.col("reason").isin("bad_production", "production_out_of_range")
    reported = lines.where(usable | dropped).select(clean_name("field_name").alias("field_name"), F.col("_month").alias("month"), usable.alias("usable"))
    in_order = Window.partitionBy("field_name").orderBy("month", F.desc("usable"))
    months = reported.withColumn("before", F.lag("month").over(in_order)).where(~F.col("month").eqNullSafe(F.col("before")))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    surviving = months.withColumn("rejected", F.count(F.when(~F.col("usable"), 1)).over(so_far)).where("usable")
    following = surviving.withColumn("last_usable", F.lag("month").over(in_order)).withColumn("months_rejected", F.col("rejected") - F.lag("rejected").over(in_order))
    missing = F.months_between("month", "last_usable").cast("long") - 1
    return following.where(missing > 0).select(
        "field_name", F.add_months("last_usable", 1).alias("gap_start"), F.add_months("month", -1).alias("gap_end"), missing.alias("months"), "months_rejected"
    )


def run_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting_gaps(read_reports(spark, data_dir, FIELD_REPORTS))
