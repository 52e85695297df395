"""Operator-level views: production concentration by month and report lateness.

Both are grouped aggregations combined map-side. The ranking window is
partitioned by month and holds one row per operator, so it stays small;
lateness percentiles come from a mergeable sketch, never from collecting an
operator's lines (one operator can file a large share of all reports).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wellspring.functions.dates import normalize_month
from wellspring.functions.ratios import half_up_ratio, in_units
from wellspring.functions.text import clean_name
from wellspring.sources.tables import FIELD_REPORTS, FIELD_STORE, read_table

# A report line counts as late when it arrives more than this many months after its production month.
LATE_AFTER_MONTHS = 2
# Relative accuracy of the lateness percentiles is 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10000


def operator_share_monthly(store: DataFrame) -> DataFrame:
    """Each operator's production, share of the month's total and rank within the month."""
    per_operator = store.groupBy("production_month", "operator").agg(
        F.sum("production_kbd").alias("production_kbd"),
        F.count_distinct("field_name").alias("fields"),
    )
    month = Window.partitionBy("production_month")
    total = F.sum("production_kbd").over(month)
    share = half_up_ratio(in_units(F.col("production_kbd"), 3) * 100, in_units(total, 3), 1)
    rank = F.rank().over(month.orderBy(F.col("production_kbd").desc_nulls_last()))
    return per_operator.select(
        "production_month",
        "operator",
        F.col("production_kbd").cast(DecimalType(20, 3)).alias("production_kbd"),
        share.alias("share_pct"),
        "fields",
        rank.alias("rank"),
    )


def report_lateness(reports: DataFrame, late_after: int = LATE_AFTER_MONTHS) -> DataFrame:
    """Per cleaned operator: lines with a parseable month, and how many months after it they arrived."""
    # The month comes out of a one-row array; otherwise Spark would parse it again wherever it is used.
    dated = reports.select("operator", "received_at", F.explode(F.array(normalize_month("production_month"))).alias("month"))
    lag = (F.year("received_at") * 12 + F.month("received_at")) - (F.year("month") * 12 + F.month("month"))
    lines = dated.select(clean_name("operator").alias("operator"), lag.alias("lag")).where(F.col("lag").isNotNull())
    quantiles = F.percentile_approx("lag", [0.5, 0.9], PERCENTILE_ACCURACY)
    return lines.groupBy("operator").agg(
        F.count(F.lit(1)).alias("lines"),
        quantiles[0].alias("median_lag_months"),
        quantiles[1].alias("p90_lag_months"),
        F.max("lag").alias("max_lag_months"),
        F.count_if(F.col("lag") > late_after).alias("late_lines"),
    )


def run_operator_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return operator_share_monthly(read_table(spark, data_dir, FIELD_STORE))


def run_report_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_lateness(read_table(spark, data_dir, FIELD_REPORTS).dropDuplicates(["line_id"]))
