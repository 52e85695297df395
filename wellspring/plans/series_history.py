"""Every value that a series month was published with, so that backtests see only what was known at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.functions.numeric import to_decimal
from wellspring.plans.series_views import series_kept, with_delivery_order


def series_history(kept: DataFrame) -> DataFrame:
    """One row per version of a (series_id, period): its value and the files that started and ended it.

    ``kept`` holds the cleaned rows of all deliveries. A version ends when a later file keeps the month with another
    value at 2 places. A file that repeats the value, or lacks the month, changes nothing, and a value that returns is a
    new version. The current version has no ``to_file``.
    """
    valued = with_delivery_order(kept).withColumn("value", to_decimal("value", 10, 2))
    order = Window.partitionBy("series_id", "period").orderBy("_file_order", "line_id")
    known = valued.withColumn("turn", F.row_number().over(order)).withColumn("before", F.lag("value").over(order))
    started = known.where((F.col("turn") == 1) | ~F.col("value").eqNullSafe(F.col("before")))
    return started.select(
        "series_id", "period", F.row_number().over(order).cast("long").alias("version"), "value",
        F.col("file_name").alias("from_file"), F.lead("file_name").over(order).alias("to_file"),
    )


def run_series_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_history(series_kept(spark, data_dir))
