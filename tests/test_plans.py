"""Physical plan checks: no Python UDFs, no nested-loop joins, filters and columns pushed to the scan."""

from __future__ import annotations

import pytest

from registry import RUNNERS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_reads_only_the_touched_months(spark, sf0001):
    from pyspark.sql import functions as F

    from wellspring.operators.merge import rows_touched

    store = spark.read.parquet(f"{sf0001}/field_store.parquet")
    winners = spark.createDataFrame([("2024-05-01",), ("2024-06-01",)], "m string").select(F.to_date("m").alias("production_month"))
    touched = rows_touched(store, winners, "production_month")
    assert {str(r[0]) for r in touched.select("production_month").distinct().collect()} == {"2024-05-01", "2024-06-01"}
    assert "In(production_month" in touched._jdf.queryExecution().executedPlan().toString()


def test_csv_sink_spreads_the_lines_of_one_file(spark, sf0001):
    import os

    from wellspring.plans.cleaning_jobs import run_csv_sink

    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert os.path.isfile(f"{sf0001}/field_reports.parquet") and len(run_csv_sink(spark, sf0001).inputFiles()) > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_reporting_gaps_sorts_once_and_holds_no_table_of_months(spark, sf0001):
    plan = _plan(RUNNERS["reporting_gaps"](spark, sf0001))
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan


def test_decline_curves_need_one_shuffle(spark, sf0001):
    plan = _plan(RUNNERS["field_decline_rates"](spark, sf0001))
    assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1 and "Join" not in plan


def test_revision_audit_sorts_lines_once_and_counts_copies_once(spark, sf0001):
    import datetime as dt

    from wellspring.operators.field_cleaning import revision_audit

    assert "Join" not in _plan(RUNNERS["revision_audit"](spark, sf0001))
    month = dt.date(2024, 5, 1)
    rows = [(1, "a", month, "Alder", 10.0), (1, "a", month, "Alder", 10.0), (2, "b", month, "Alder", 12.0), (2, "b", month, "Alder", 12.0), (3, "b", month, "Alder", 7.0), (4, "b", month, "Birch", 5.0)]
    lines = spark.createDataFrame(rows, "line_id long, report_file string, production_month date, field_name string, production_kbd double")
    assert {tuple(r) for r in revision_audit(lines).collect()} == {("a", 1, 0, None), ("b", 3, 2, -1.0)}


def test_refused_field_load_stores_no_batch(spark, tmp_path, monkeypatch):
    import datetime as dt

    from wellspring.operators.stored_rows import FIELD_STORE_SCHEMA, ConstraintViolation
    from wellspring.plans import loads
    from wellspring.sources.snapshots import SnapshotTable

    table = SnapshotTable(spark, str(tmp_path), "fields")
    table.commit(spark.createDataFrame([], FIELD_STORE_SCHEMA))
    monkeypatch.setattr(loads, "checkpointed", lambda df: pytest.fail("stored before the check"))
    rows = [(1, dt.date(2024, 5, 1), "A" * 101, None, None, 1.0, None, None, "")]
    clean = spark.createDataFrame(rows, "line_id long, production_month date, field_name string, operator string, crude_grade string, production_kbd double, nameplate_kbd double, shut_in_kbd double, shut_in_reason string")
    with pytest.raises(ConstraintViolation, match="field_name too_long x1"):
        loads.load_fields(table, clean)
