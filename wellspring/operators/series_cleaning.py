"""Cleaning of delivered monthly series files.

Each file is cleaned on its own. A line is dropped at its first failure:
bad date, non-numeric value, below range, above range, or a period already
kept from an earlier line of the same file. The first-kept line per period is
found with ``min_by`` inside an aggregation, so duplicates collapse map-side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellspring.session import checkpointed

from wellspring.functions.dates import parse_period
from wellspring.functions.numeric import numeric_value

# Plausible value ranges by series id prefix, bounds inclusive:
# benchmark prices in USD per barrel, national production in kbd.
SERIES_RANGES = {"PX.": (5.0, 250.0), "PR.": (100.0, 3000.0)}

REJECT_REASONS = ["bad_date", "non_numeric", "too_low", "too_high", "duplicate"]


def _range_bound(series_id: Column, index: int, ranges: dict[str, tuple[float, float]]) -> Column:
    return F.coalesce(*[F.when(series_id.startswith(p), F.lit(bounds[index])) for p, bounds in ranges.items()], F.lit(None).cast("double"))


def classify_lines(lines: DataFrame, ranges: dict[str, tuple[float, float]] = SERIES_RANGES) -> DataFrame:
    """Add ``period_date``, ``num_value`` and the first non-duplicate failure as ``reason``.

    ``lines`` has ``file_name``, ``series_id``, ``line_id``, ``period`` and ``value``
    (text, or already numeric for API records). A series without a known range
    has no range check.
    """
    value_type = lines.schema["value"].dataType
    lo = _range_bound(F.col("series_id"), 0, ranges)
    hi = _range_bound(F.col("series_id"), 1, ranges)
    return (
        lines.withColumn("period_date", parse_period("period"))
        .withColumn("num_value", numeric_value("value", value_type))
        .withColumn(
            "reason",
            F.when(F.col("period_date").isNull(), "bad_date")
            .when(F.col("num_value").isNull(), "non_numeric")
            .when(F.col("num_value") < lo, "too_low")
            .when(F.col("num_value") > hi, "too_high"),
        )
    )


@dataclass
class CleanedSeries:
    """Kept rows (one per file and period), rejected lines with reasons, and the classified lines."""

    kept: DataFrame
    rejected: DataFrame
    classified: DataFrame


def clean_series_lines(lines: DataFrame, ranges: dict[str, tuple[float, float]] = SERIES_RANGES, checkpoint: bool = False) -> CleanedSeries:
    """Kept rows, rejected lines and audit input; ``checkpoint`` parses once for several consumers."""
    classified = classify_lines(lines, ranges)
    if checkpoint:
        classified = checkpointed(classified)
    candidates = classified.where(F.col("reason").isNull())
    kept = (
        candidates.groupBy("file_name", "period_date")
        .agg(F.min_by(F.struct("series_id", "num_value", "line_id"), F.col("line_id")).alias("k"))
        .select(
            "file_name",
            F.col("k.series_id").alias("series_id"),
            F.col("period_date").alias("period"),
            F.col("k.num_value").alias("value"),
            F.col("k.line_id").alias("line_id"),
        )
    )
    duplicates = candidates.join(kept.select("file_name", "line_id"), ["file_name", "line_id"], "left_anti").withColumn(
        "reason", F.lit("duplicate")
    )
    rejected = (
        classified.where(F.col("reason").isNotNull())
        .unionByName(duplicates)
        .select("file_name", "series_id", "line_id", "period", F.col("value").cast("string").alias("value"), "reason")
    )
    return CleanedSeries(kept=kept, rejected=rejected, classified=classified)


def clean_series(lines: DataFrame, ranges: dict[str, tuple[float, float]] = SERIES_RANGES) -> DataFrame:
    """One row per kept (file_name, period): file_name, series_id, period, value, line_id."""
    return clean_series_lines(lines, ranges).kept


def cleaning_audit(cleaned: CleanedSeries) -> DataFrame:
    """Per file: lines loaded, dropped under each first-failure reason, and kept."""
    counts = cleaned.classified.groupBy("file_name").agg(
        F.min("series_id").alias("series_id"),
        F.count(F.lit(1)).alias("loaded"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS[:-1]],
        F.count_if(F.col("reason").isNull()).alias("_candidates"),
    )
    kept = cleaned.kept.groupBy("file_name").agg(F.count(F.lit(1)).alias("kept"))
    return (
        counts.join(kept, "file_name", "left")
        .withColumn("kept", F.coalesce("kept", F.lit(0)).cast("bigint"))
        .withColumn("duplicate", (F.col("_candidates") - F.col("kept")).cast("bigint"))
        .select("file_name", "series_id", "loaded", *REJECT_REASONS, "kept")
    )


def series_profile(kept: DataFrame) -> DataFrame:
    """Per file with kept rows: row count, month range, min, max and mean value."""
    return kept.groupBy("file_name").agg(
        F.min("series_id").alias("series_id"),
        F.count(F.lit(1)).alias("rows"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )
