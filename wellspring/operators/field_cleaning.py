"""Cleaning of raw field production report lines and quota report lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspring.functions.dates import normalize_month
from wellspring.functions.numeric import coerce_numeric
from wellspring.functions.text import clean_name, clean_reason_staged, strip_edges

# Plausible field production in kbd, bounds inclusive.
FIELD_PRODUCTION_RANGE = (0.0, 2000.0)

FIELD_REJECT_REASONS = ["bad_month", "no_field_name", "bad_production", "production_out_of_range"]
REJECT_COLUMNS = ["line_id", "report_file", "reason", "production_month", "field_name", "production_kbd"]

CLEAN_FIELD_COLUMNS = [
    "line_id", "production_month", "field_name", "operator", "crude_grade",
    "production_kbd", "nameplate_kbd", "shut_in_kbd", "shut_in_reason",
]


def classify_field_lines(reports: DataFrame, production_range: tuple[float, float] = FIELD_PRODUCTION_RANGE) -> DataFrame:
    """Add the parsed month, numeric measures and the first failure as ``reason``.

    The parsed values come out of a one-row array. Spark would otherwise repeat the parsing in every filter on them, which
    also makes the generated code longer than the JVM compiles.
    """
    lo, hi = production_range
    if "shut_in_reason" not in reports.columns:
        reports = reports.withColumn("shut_in_reason", F.lit(None).cast("string"))
    parsed = F.struct(
        normalize_month("production_month").alias("_month"),
        coerce_numeric("production_kbd").alias("_production"),
        coerce_numeric("nameplate_kbd").alias("_nameplate"),
    )
    return reports.select("*", F.inline(F.array(parsed))).withColumn(
        "reason",
        F.when(F.col("_month").isNull(), "bad_month")
        .when(F.col("field_name").isNull(), "no_field_name")
        .when(F.col("_production").isNull(), "bad_production")
        .when(~F.col("_production").between(lo, hi), "production_out_of_range"),
    )


def staged_shut_in(nameplate, production):
    """Offline capacity as the clean file holds it: NULL if either input is NULL, never negative."""
    return F.when(nameplate.isNotNull() & production.isNotNull(), F.greatest(nameplate - production, F.lit(0.0)))


def clean_fields(reports: DataFrame, production_range: tuple[float, float] = FIELD_PRODUCTION_RANGE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed monthly field rows with staged shut-in; one row per surviving line, copies included.

    The rows also carry the report columns named in ``keep``.
    """
    return (
        classify_field_lines(reports, production_range)
        .where(F.col("reason").isNull())
        .select(
            "line_id",
            *keep,
            F.col("_month").alias("production_month"),
            clean_name("field_name").alias("field_name"),
            clean_name("operator").alias("operator"),
            clean_name("crude_grade").alias("crude_grade"),
            F.col("_production").alias("production_kbd"),
            F.col("_nameplate").alias("nameplate_kbd"),
            staged_shut_in(F.col("_nameplate"), F.col("_production")).alias("shut_in_kbd"),
            clean_reason_staged("shut_in_reason").alias("shut_in_reason"),
        )
    )


def field_rejects(reports: DataFrame, production_range: tuple[float, float] = FIELD_PRODUCTION_RANGE) -> DataFrame:
    """The lines cleaning drops, each with its first failing rule and the raw values."""
    return (
        classify_field_lines(reports, production_range)
        .where(F.col("reason").isNotNull())
        .select(*REJECT_COLUMNS)
    )


def field_summary(clean: DataFrame) -> DataFrame:
    """One row: rows, month range, exact distinct fields and rows missing production."""
    return clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("production_month").alias("first_month"),
        F.max("production_month").alias("last_month"),
        F.count_distinct("field_name").alias("fields"),
        F.count_if(F.col("production_kbd").isNull()).alias("missing_production"),
    )


def field_revisions(clean: DataFrame) -> DataFrame:
    """Per field-month reported on two or more lines: first and last production and the change."""
    return (
        clean.groupBy("production_month", "field_name")
        .agg(
            F.count_distinct("line_id").alias("reports"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            F.min_by("production_kbd", "line_id").alias("first_production"),
            F.max_by("production_kbd", "line_id").alias("last_production"),
        )
        .where(F.col("reports") >= 2)
        .withColumn("change_kbd", F.col("last_production") - F.col("first_production"))
    )


def clean_quotas(reports: DataFrame) -> DataFrame:
    """Typed quota rows by country; rows with an unparseable month are dropped, missing measures kept."""
    return (
        reports.withColumn("_month", normalize_month("quota_month"))
        .where(F.col("_month").isNotNull())
        .select(
            "line_id",
            F.upper(strip_edges("country_code")).alias("country_code"),
            F.col("_month").alias("quota_month"),
            coerce_numeric("quota_kbd").alias("quota_kbd"),
            coerce_numeric("actual_kbd").alias("actual_kbd"),
        )
    )


def quota_summary(clean: DataFrame) -> DataFrame:
    """Per country: rows, month range and the mean of (actual / quota - 1) x 100 over usable rows."""
    usable = F.col("actual_kbd").isNotNull() & F.col("quota_kbd").isNotNull() & (F.col("quota_kbd") != 0)
    deviation = F.when(usable, (F.col("actual_kbd") / F.col("quota_kbd") - 1) * 100)
    return clean.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("quota_month").alias("first_month"),
        F.max("quota_month").alias("last_month"),
        F.avg(deviation).alias("avg_compliance_pct"),
    )


def revision_audit(clean: DataFrame) -> DataFrame:
    """Per report file: its distinct lines, how many revise a field-month first reported on an earlier
    line, and the production change of those revisions against that first report.

    Lines are shuffled and sorted once, by field-month and line. In that order copies of a line are neighbours
    and the first report stands at the top.
    """
    by_line = Window.partitionBy("production_month", "field_name").orderBy("line_id")
    lines = clean.select(
        "line_id", "report_file", "production_kbd",
        F.lag("line_id").over(by_line).alias("_line_before"),
        F.first("line_id").over(by_line).alias("_first_line"),
        F.first("production_kbd").over(by_line).alias("_first_production"),
    )
    revising = F.col("line_id") > F.col("_first_line")
    return (
        lines.where(~F.col("line_id").eqNullSafe(F.col("_line_before")))
        .groupBy("report_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(revising).alias("revising_lines"),
            F.sum(F.when(revising, F.col("production_kbd") - F.col("_first_production"))).alias("net_change_kbd"),
        )
    )
