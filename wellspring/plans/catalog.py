"""Named views over a data folder: register them as temporary views and read one by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wellspring.plans import field_views, series_views

VIEWS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "v_monthly_production_price": series_views.run_monthly_production_price,
    "v_quota_compliance": series_views.run_quota_compliance,
    "v_top_fields_recent": field_views.run_top_fields_recent,
    "v_shut_in_detail": field_views.run_shut_in_detail,
    "v_national_shut_in_monthly": field_views.run_national_shut_in_monthly,
    "v_price_production_rolling": series_views.run_price_production_rolling,
}


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Create or replace one temporary view per analytic view; nothing runs until a view is read."""
    for name, build in VIEWS.items():
        build(spark, data_dir).createOrReplaceTempView(name)
    return list(VIEWS)


def load_view(spark: SparkSession, name: str) -> DataFrame:
    """A registered view by name, for SQL users: ``spark.sql(f"SELECT * FROM {name}")`` is the same."""
    return spark.table(name)
