"""Decline curves of fields since their peak."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.sources.tables import FIELD_STORE, read_table


def field_decline_rates(store: DataFrame) -> DataFrame:
    """Per field: its peak, the yearly factor of an exponential curve fitted from there on, and the output that it gives a year ahead.

    The curve is the least-squares line through the logarithm of production over the months since the peak, the latest month of
    largest production. Months without production are left out. With one month there is no curve: factor and forecast are NULL.

    Rows are sorted once by field and month. Peak, curve and the count of months all follow that order, so memory holds one field at a time.
    """
    produced = store.where(F.col("production_kbd") > 0).select("field_name", "production_month", "production_kbd")
    before = F.lag("production_month").over(Window.partitionBy("field_name").orderBy("production_month"))
    months = produced.withColumn("new_month", ~F.col("production_month").eqNullSafe(before))
    peaks = months.withColumn("peak", F.max(F.struct("production_kbd", "production_month")).over(Window.partitionBy("field_name")))
    month = F.months_between("production_month", "peak.production_month")
    since = peaks.where(month >= 0).select("field_name", "peak", "new_month", month.alias("x"), F.ln(F.col("production_kbd").cast("double")).alias("y"))
    curves = since.groupBy("field_name", "peak").agg(
        F.count_if("new_month").alias("months_fitted"), F.regr_slope("y", "x").alias("slope"), F.regr_intercept("y", "x").alias("start"), F.max("x").alias("last")
    )
    fitted = F.col("months_fitted") > 1
    return curves.select(
        "field_name",
        F.col("peak.production_month").alias("peak_month"),
        F.col("peak.production_kbd").alias("peak_kbd"),
        "months_fitted",
        F.when(fitted, F.exp(F.col("slope") * 12)).alias("annual_factor"),
        F.when(fitted, F.exp(F.col("start") + F.col("slope") * (F.col("last") + 12))).alias("forecast_kbd"),
    )


def run_field_decline_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return field_decline_rates(read_table(spark, data_dir, FIELD_STORE))
