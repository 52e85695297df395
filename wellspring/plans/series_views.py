"""National production, benchmark price and quota views.

The stored series tables hold one row per (country, month) or month, so the
per-country windows here run over bounded partitions: a country has at most
one row per calendar month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wellspring.functions.numeric import to_decimal
from wellspring.functions.ratios import half_up_ratio, in_units, pearson_from_sums
from wellspring.operators.field_cleaning import clean_quotas
from wellspring.operators.merge import last_per_key
from wellspring.operators.series_cleaning import clean_series
from wellspring.sources.tables import QUOTA_REPORTS, SERIES_ROWS, read_reports, read_table

BENCHMARK_SERIES = "PX.B1.M"
NATIONAL_PATTERN = r"^PR\.(.+)\.M$"
PRICE_SOURCE = "EIA"
QUOTA_SOURCE = "OPEC"
AMOUNT = DecimalType(10, 2)
YEARS = (2015, 2025)
ROLLING_ROWS = 12
LAG_ROWS = 12


def with_delivery_order(kept: DataFrame) -> DataFrame:
    """Kept rows with ``_file_order``, by which later deliveries come later: the file's first kept line.

    A file keeps at most one row per month, so its window is bounded by the number of months.
    """
    return kept.withColumn("_file_order", F.min("line_id").over(Window.partitionBy("file_name")))


def latest_delivery_values(kept: DataFrame, key_cols: list[str]) -> DataFrame:
    """Per key and period, the kept value of the last file to deliver it."""
    return (
        with_delivery_order(kept).groupBy(*key_cols, "period")
        .agg(F.max_by(F.struct("value", "line_id", "file_name"), F.struct("_file_order", "line_id")).alias("w"))
        .select(*key_cols, "period", F.col("w.value").alias("value"), F.col("w.line_id").alias("line_id"))
    )


def latest_series_values(kept: DataFrame) -> DataFrame:
    """Per series and month, the last delivered value; the price and national tables are cut from it.

    Both tables filter this one aggregate, so a plan that needs both shares
    the shuffles below it instead of cleaning the files twice.
    """
    return latest_delivery_values(kept, ["series_id"])


def price_batch(kept: DataFrame, series_id: str = BENCHMARK_SERIES) -> DataFrame:
    """price_date and price_usd (2 places) from the last delivery of each month."""
    return price_rows(latest_series_values(kept), series_id)


def price_rows(latest: DataFrame, series_id: str = BENCHMARK_SERIES) -> DataFrame:
    rows = latest.where(F.col("series_id") == series_id)
    return rows.select(F.col("period").alias("price_date"), to_decimal("value", 10, 2).alias("price_usd"), "value")


def national_batch(kept: DataFrame) -> DataFrame:
    """country_code, production_month and production_kbd (2 places) from every PR.<cc>.M series."""
    return national_rows(latest_series_values(kept))


def national_rows(latest: DataFrame) -> DataFrame:
    rows = latest.where(F.col("series_id").rlike(NATIONAL_PATTERN))
    return rows.select(
        F.regexp_extract("series_id", NATIONAL_PATTERN, 1).alias("country_code"),
        F.col("period").alias("production_month"),
        to_decimal("value", 10, 2).alias("production_kbd"),
        "value",
    )


def typed_quotas(clean: DataFrame) -> DataFrame:
    """Clean quota rows with measures at 2 places; the source measures are kept, to tell values that don't fit."""
    return clean.select(
        "country_code", "quota_month", "line_id",
        to_decimal("quota_kbd", 10, 2).alias("quota_kbd"), to_decimal("actual_kbd", 10, 2).alias("actual_kbd"),
        F.col("quota_kbd").alias("_quota_source"), F.col("actual_kbd").alias("_actual_source"),
    )


def quota_batch(clean: DataFrame) -> DataFrame:
    """One row per (country_code, quota_month): the last line wins, NULL measures included."""
    return last_per_key(typed_quotas(clean), ["country_code", "quota_month"], "line_id")


def monthly_production_price(national: DataFrame, prices: DataFrame, lag_rows: int = LAG_ROWS) -> DataFrame:
    """Production with the month's price and the change against ``lag_rows`` rows earlier.

    The lag counts rows, not calendar months, so a missing month reaches further back.
    The price side has one row per month; adaptive execution broadcasts it when
    its measured size is small and falls back to a shuffle join otherwise.
    """
    p = prices.select(F.trunc("price_date", "month").alias("production_month"), F.col("price_usd").alias("brent_price_usd"))
    w = Window.partitionBy("country_code").orderBy("production_month")
    prev = F.lag("production_kbd", lag_rows).over(w)
    base = national.select("country_code", "production_month", "production_kbd").join(p, "production_month", "left")
    with_prev = base.withColumn("production_kbd_prev_year", prev)
    change = half_up_ratio(
        in_units(F.col("production_kbd") - F.col("production_kbd_prev_year"), 2) * 100,
        in_units(F.col("production_kbd_prev_year"), 2),
        2,
    )
    return with_prev.select(
        "country_code", "production_month", "production_kbd", "brent_price_usd", "production_kbd_prev_year",
        change.alias("yoy_change_pct"),
    )


def quota_compliance(quotas: DataFrame, national: DataFrame) -> DataFrame:
    """Quota against actual per country and month, as a volume gap and a percent deviation."""
    n = national.select(
        "country_code", F.col("production_month").alias("quota_month"), F.col("production_kbd").alias("eia_production_kbd")
    )
    gap = F.col("actual_kbd") - F.col("quota_kbd")
    pct = F.when(
        F.col("actual_kbd").isNotNull(),
        half_up_ratio(in_units(gap, 2) * 100, in_units(F.col("quota_kbd"), 2), 2),
    )
    return quotas.select("country_code", "quota_month", "quota_kbd", "actual_kbd").join(n, ["country_code", "quota_month"], "left").select(
        "country_code", "quota_month", "quota_kbd", "actual_kbd", "eia_production_kbd",
        gap.cast(DecimalType(11, 2)).alias("vs_quota_kbd"), pct.alias("compliance_pct"),
    )


def quota_headroom(quotas: DataFrame, national: DataFrame) -> DataFrame:
    """Quota minus reported national production per country and month, with a running count of months over quota.

    The running count is a window per country in month order; a country has
    at most one row per month, so each window partition stays small.
    """
    n = national.select("country_code", F.col("production_month").alias("quota_month"), F.col("production_kbd").alias("eia_production_kbd"))
    joined = quotas.select("country_code", "quota_month", "quota_kbd").join(n, ["country_code", "quota_month"], "left")
    over = F.coalesce(F.col("eia_production_kbd") > F.col("quota_kbd"), F.lit(False))
    running = Window.partitionBy("country_code").orderBy("quota_month").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        "country_code",
        "quota_month",
        "quota_kbd",
        "eia_production_kbd",
        (F.col("quota_kbd") - F.col("eia_production_kbd")).cast(DecimalType(11, 2)).alias("headroom_kbd"),
        over.alias("over_quota"),
        F.sum(over.cast("int")).over(running).cast("bigint").alias("months_over_quota"),
    )


def _pair_sums(x: Column, y: Column) -> list[Column]:
    return [F.count(F.lit(1)), F.sum(x), F.sum(y), F.sum(x * y), F.sum(x * x), F.sum(y * y)]


def _corr(sums: list[Column]) -> Column:
    return F.round(pearson_from_sums(*sums), 4)


def complete_rows(mpp: DataFrame) -> DataFrame:
    return mpp.where(F.col("production_kbd").isNotNull() & F.col("brent_price_usd").isNotNull())


def price_production_rolling(mpp: DataFrame, rows: int = ROLLING_ROWS) -> DataFrame:
    """Pearson r of production and price over each row and up to ``rows - 1`` earlier complete rows."""
    w = Window.partitionBy("country_code").orderBy("production_month").rowsBetween(-(rows - 1), 0)
    x, y = F.col("production_kbd"), F.col("brent_price_usd")
    sums = [s.over(w) for s in _pair_sums(x, y)]
    return complete_rows(mpp).select("country_code", "production_month", "production_kbd", "brent_price_usd", _corr(sums).alias("rolling_12m_corr"))


def pearson_corr(mpp: DataFrame) -> DataFrame:
    """Whole-span Pearson r of production and price per country."""
    x, y = F.col("production_kbd"), F.col("brent_price_usd")
    agg = complete_rows(mpp).groupBy("country_code").agg(*[s.alias(f"_s{i}") for i, s in enumerate(_pair_sums(x, y))])
    sums = [F.col(f"_s{i}") for i in range(6)]
    return agg.select("country_code", F.col("_s0").alias("pairs"), _corr(sums).alias("corr"))


def year_bounds(years: tuple[int, int] = YEARS) -> tuple[dt.date, dt.date]:
    return dt.date(years[0], 1, 1), dt.date(years[1], 12, 31)


def within_years(df: DataFrame, column: str, years: tuple[int, int] = YEARS) -> DataFrame:
    """Inclusive year filter, applied after any window so early rows keep their lags."""
    lo, hi = year_bounds(years)
    return df.where(F.col(column).between(F.lit(lo), F.lit(hi)))


# Runners over a data folder: the stored tables are derived from the raw files.
def series_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_series(read_table(spark, data_dir, SERIES_ROWS))


def national_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return national_batch(series_kept(spark, data_dir)).drop("value")


def price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_batch(series_kept(spark, data_dir)).drop("value")


def quota_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return quota_batch(clean_quotas(read_reports(spark, data_dir, QUOTA_REPORTS)))


def run_monthly_production_price(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = series_kept(spark, data_dir)
    return monthly_production_price(national_batch(kept), price_batch(kept))


def run_quota_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    return quota_compliance(quota_table(spark, data_dir), national_table(spark, data_dir))


def run_quota_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    return quota_headroom(quota_table(spark, data_dir), national_table(spark, data_dir))


def run_price_production_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_production_rolling(run_monthly_production_price(spark, data_dir))


def run_pearson_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    return pearson_corr(run_monthly_production_price(spark, data_dir))
