"""Why and for how long capacity is offline."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wellspring.functions.ratios import half_up_ratio, in_units
from wellspring.functions.text import clean_reason_stored
from wellspring.sources.tables import FIELD_STORE, read_table

VOLUME = DecimalType(20, 3)
OUTAGE_SHARE = Decimal("0.25")  # of the nameplate: more than this offline is an outage


def stated_cause() -> Column:
    """The shut-in reason whatever its case and edge white space; NULL if there is none."""
    return F.lower(clean_reason_stored("shut_in_reason"))


def shut_in_causes(store: DataFrame) -> DataFrame:
    """Per month and stated cause: the capacity offline, its fields and its share of the month's total, in percent."""
    offline = store.where(F.col("shut_in_kbd") > 0)
    month = offline.groupBy("production_month").agg(F.sum("shut_in_kbd").alias("total"))
    causes = offline.groupBy("production_month", stated_cause().alias("cause")).agg(
        F.sum("shut_in_kbd").cast(VOLUME).alias("shut_in_kbd"), F.count_distinct("field_name").alias("fields")
    )
    share = half_up_ratio(in_units(F.col("shut_in_kbd"), 3) * 100, in_units(F.col("total"), 3), 1)
    return causes.join(month, "production_month").select("production_month", "cause", "shut_in_kbd", "fields", share.alias("share_pct"))


def outage_episodes(store: DataFrame, share: Decimal = OUTAGE_SHARE) -> DataFrame:
    """One row per run of calendar months in which a field has over ``share`` of its nameplate offline.

    ``lost_kbbl`` is the volume lost in thousand barrels, ``cause`` the stated cause of most of it. An outage is ``ended`` if the
    field has a row in the month after it, else ``open``. Rows are summed per field, month and cause before the window.
    """
    offline = store.where(F.try_divide("shut_in_kbd", "nameplate_kbd") > F.lit(share))
    lost = F.sum(F.col("shut_in_kbd") * F.dayofmonth(F.last_day("production_month")))
    months = offline.groupBy("field_name", "production_month", stated_cause().alias("cause")).agg(lost.alias("lost"))
    # Months in a row less their rank among the field's offline months are one and the same date.
    rank = F.dense_rank().over(Window.partitionBy("field_name").orderBy("production_month"))
    runs = months.withColumn("run", F.add_months("production_month", -rank))
    causes = runs.groupBy("field_name", "run", "cause").agg(F.sum("lost").alias("lost"), F.min("production_month").alias("first"), F.max("production_month").alias("last"))
    most = F.min(F.when(F.col("cause").isNotNull(), F.struct((-F.col("lost")).alias("lost"), "cause")))
    outages = causes.groupBy("field_name", "run").agg(
        F.min("first").alias("outage_start"), F.max("last").alias("outage_end"), F.sum("lost").cast(VOLUME).alias("lost_kbbl"), most["cause"].alias("cause")
    )
    next_rows = store.select("field_name", F.add_months("production_month", -1).alias("outage_end"), F.lit("ended").alias("status")).distinct()
    return outages.join(next_rows, ["field_name", "outage_end"], "left").select(
        "field_name", "outage_start", "outage_end", (F.months_between("outage_end", "outage_start").cast("long") + 1).alias("months"),
        "lost_kbbl", "cause", F.coalesce("status", F.lit("open")).alias("status"),
    )


def run_shut_in_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    return shut_in_causes(read_table(spark, data_dir, FIELD_STORE))


def run_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return outage_episodes(read_table(spark, data_dir, FIELD_STORE))
