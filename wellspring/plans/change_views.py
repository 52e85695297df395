"""What moves production: earlier price changes, and the fields behind each year-on-year change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellspring.plans.series_views import national_batch, price_batch, series_kept
from wellspring.sources.tables import FIELD_STORE, read_table

LAGS = 12


def monthly_changes(series: DataFrame, month: str, value: str, keys: list[str]) -> DataFrame:
    """``month`` and relative ``change`` against the calendar month just before, where both have a value other than 0."""
    order = Window.partitionBy(*keys, F.lit(0)).orderBy(month)
    before = series.select(*keys, F.col(month).alias("month"), F.col(value).cast("double").alias("now"),
                           F.lag(month).over(order).alias("month_before"), F.lag(value).over(order).cast("double").alias("then"))
    before = before.where(F.col("month_before") == F.add_months("month", -1))
    # Whole cents make equal relative changes equal as doubles.
    change = F.try_divide(F.round(F.col("now") * 100) - F.round(F.col("then") * 100), F.round(F.col("then") * 100))
    return before.select(*keys, "month", change.alias("change")).where("change is not null")


def price_lead_correlation(national: DataFrame, prices: DataFrame, lags: int = LAGS) -> DataFrame:
    """Pearson correlation of monthly price changes with each country's production changes 0 to ``lags`` months later.

    A row for every country and lag: ``pairs`` counts the months that have both changes, and ``corr`` is NULL with fewer than
    two pairs or if either side never varies. Prices have one row a month, so each is copied to all lags and
    met by one join and one aggregation.
    """
    price = monthly_changes(prices, "price_date", "price_usd", [])
    price = price.withColumn("lag_months", F.explode(F.sequence(F.lit(0), F.lit(lags)))).select("lag_months", F.expr("add_months(month, lag_months)").alias("month"), F.col("change").alias("x"))
    pairs = monthly_changes(national, "production_month", "production_kbd", ["country_code"]).withColumnRenamed("change", "y").join(price, "month")
    spread = F.stddev_pop("x") * F.stddev_pop("y")
    varied = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    found = pairs.groupBy("country_code", "lag_months").agg(F.count("*").alias("pairs"), F.when(varied, F.try_divide(F.covar_pop("x", "y"), spread)).alias("corr"))
    asked = national.select("country_code").distinct().withColumn("lag_months", F.explode(F.sequence(F.lit(0), F.lit(lags))))
    return asked.join(found, ["country_code", "lag_months"], "left").select("country_code", "lag_months", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), "corr")


def production_change_drivers(store: DataFrame) -> DataFrame:
    """Each field's part in the change of total production against the same month a year earlier.

    A stored row counts once for its own month and once, as last year's figure, for the month a year later. So months
    are compared by one aggregation instead of a self-join. Months without rows a year earlier, or
    without own rows, are left out. ``contribution_pct`` is relative to last year's total.
    """
    amount = F.coalesce("production_kbd", F.lit(0))
    totals = store.groupBy("production_month").agg(F.sum(amount).alias("total"))
    earlier = totals.select(F.add_months("production_month", 12).alias("production_month"), F.col("total").alias("total_before"))
    compared = totals.join(earlier, "production_month").select("production_month", "total_before")
    sides = F.explode(F.array(F.struct(F.lit(0).alias("ago"), F.lit(False).alias("earlier")), F.struct(F.lit(12).alias("ago"), F.lit(True).alias("earlier"))))
    rows = store.select("production_month", "field_name", amount.alias("kbd"), sides.alias("side"))
    rows = rows.select(F.expr("add_months(production_month, side.ago)").alias("production_month"), "field_name", "kbd", "side.earlier")
    now, before = (F.sum(F.when(F.col("earlier") == side, F.col("kbd")).otherwise(0)).cast("decimal(10,3)") for side in (False, True))
    fields = rows.groupBy("production_month", "field_name").agg(
        now.alias("production_kbd"), before.alias("prev_year_kbd"), F.bool_or("earlier").alias("was"), F.bool_or(~F.col("earlier")).alias("is"))
    change = (F.col("production_kbd") - F.col("prev_year_kbd")).cast("decimal(11,3)")
    return fields.join(compared, "production_month").select(
        "production_month", "field_name", F.when(~F.col("was"), "started").when(~F.col("is"), "stopped").otherwise("continuing").alias("status"),
        "production_kbd", "prev_year_kbd", change.alias("change_kbd"),
        F.try_divide(change.cast("double") * 100, F.col("total_before").cast("double")).alias("contribution_pct"),
    )


def run_price_lead_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = series_kept(spark, data_dir)
    return price_lead_correlation(national_batch(kept), price_batch(kept))


def run_production_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return production_change_drivers(read_table(spark, data_dir, FIELD_STORE))
