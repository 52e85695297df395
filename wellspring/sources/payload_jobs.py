"""Runners for the payload queries: extraction, landing with rejects, and series selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellspring.session import warehouse_path
from wellspring.sources.payloads import json_series_extract, land_series_payloads, newest_records, parse_payloads, payload_errors, series_select
from wellspring.sources.snapshots import SnapshotTable
from wellspring.sources.tables import SERIES_PAYLOADS, read_table

# The crude-production series of one country, from the first month of 2010.
SELECT_COUNTRY = "QNA"
SELECT_PRODUCT = "53"
SELECT_ACTIVITY = "1"
SELECT_START = "2010-01"


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SERIES_PAYLOADS)


def run_json_series_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every valid payload; the malformed ones are written to the payload error table."""
    parsed = parse_payloads(_payloads(spark, data_dir))
    SnapshotTable(spark, warehouse_path(spark, data_dir), "payload_errors").commit(payload_errors(parsed))
    return json_series_extract(parsed)


def run_land_series_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the newest valid fetch per key as a new version, rejected payloads beside it."""
    wh = warehouse_path(spark, data_dir)
    parsed = parse_payloads(_payloads(spark, data_dir))
    SnapshotTable(spark, wh, "payload_rejects").commit(payload_errors(parsed))
    table = SnapshotTable(spark, wh, "landed_payloads")
    table.commit(newest_records(parsed))
    return table.read()


def run_series_select(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = land_series_payloads(_payloads(spark, data_dir))
    return series_select(landed, SELECT_COUNTRY, SELECT_PRODUCT, SELECT_ACTIVITY, SELECT_START)
