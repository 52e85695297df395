"""Keyed merges, constraint refusal and reruns on small made-up batches."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from wellspring.operators.field_cleaning import clean_fields
from wellspring.operators.stored_rows import ConstraintViolation
from wellspring.plans import loads
from wellspring.sources.snapshots import SnapshotTable


def _warehouse() -> str:
    return tempfile.mkdtemp(prefix="wellspring-loads-", dir="/tmp")


QUOTA_CLEAN = "line_id long, country_code string, quota_month date, quota_kbd double, actual_kbd double"


def test_quota_load_last_line_wins_nulls_overwrite_and_rerun_is_stable(spark):
    table = SnapshotTable(spark, _warehouse(), "opec_quotas")
    jan, feb = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    first = spark.createDataFrame([(1, "QNA", jan, 1000.0, 900.0), (2, "QNA", feb, 1000.0, 950.0), (3, "QNA", jan, 1000.0, 910.555)], QUOTA_CLEAN)
    out = {r["quota_month"]: r for r in loads.load_quotas(table, first, load_ts=dt.datetime(2024, 1, 1)).collect()}
    assert out[jan]["actual_kbd"] == Decimal("910.56") and out[jan]["source"] == "OPEC"
    assert sorted(r["id"] for r in out.values()) == [1, 2]
    second = spark.createDataFrame([(4, "QNA", feb, 1000.0, None)], QUOTA_CLEAN)
    after = {r["quota_month"]: r for r in loads.load_quotas(table, second, load_ts=dt.datetime(2024, 2, 1)).collect()}
    assert after[feb]["actual_kbd"] is None
    assert after[feb]["id"] == out[feb]["id"] and after[feb]["created_at"] == dt.datetime(2024, 1, 1)
    again = {r["quota_month"]: r.asDict() for r in loads.load_quotas(table, second, load_ts=dt.datetime(2024, 3, 1)).collect()}
    assert again == {k: v.asDict() for k, v in after.items()}


SERIES_KEPT = "file_name string, series_id string, period date, value double, line_id long"


def test_price_load_takes_the_last_file_and_keeps_dropped_months(spark):
    table = SnapshotTable(spark, _warehouse(), "brent_prices")
    rows = [("f1", "PX.B1.M", dt.date(2023, 1, 1), 70.0, 1), ("f1", "PX.B1.M", dt.date(2023, 2, 1), 71.0, 2),
            ("f2", "PX.B1.M", dt.date(2023, 1, 1), 72.005, 10), ("f2", "PX.B2.M", dt.date(2023, 2, 1), 99.0, 11)]
    got = {r["price_date"]: r["price_usd"] for r in loads.load_prices(table, spark.createDataFrame(rows, SERIES_KEPT)).collect()}
    assert got == {dt.date(2023, 1, 1): Decimal("72.01"), dt.date(2023, 2, 1): Decimal("71.00")}


def test_price_load_refuses_a_missing_price_and_leaves_the_table(spark):
    table = SnapshotTable(spark, _warehouse(), "brent_prices")
    from wellspring.plans.loads import PRICE_SCHEMA

    batch = spark.createDataFrame([(dt.date(2023, 1, 1), None, None)], "price_date date, price_usd decimal(10,2), value double")
    with pytest.raises(ConstraintViolation, match="price_usd"):
        loads.load_keyed(table, batch, schema=PRICE_SCHEMA, key_cols=["price_date"], update_cols=["price_usd"], source="EIA",
                         measures={}, not_null=["price_date", "price_usd"])
    assert table.latest() is None


FIELDS = ("line_id long, report_file string, production_month string, field_name string, operator string, crude_grade string, "
          "production_kbd string, nameplate_kbd string, shut_in_reason string")
STORE = ("id long, production_month date, field_name string, operator string, crude_grade string, production_kbd decimal(10,3), "
         "nameplate_kbd decimal(10,3), shut_in_kbd decimal(10,3), shut_in_reason string, source string, created_at timestamp_ntz")


def _store_table(spark, rows):
    wh = _warehouse()
    path = f"{wh}/seed"
    spark.createDataFrame(rows, STORE).write.parquet(path)
    return loads.seeded_field_table(SnapshotTable(spark, wh, "production_by_field"), path)


def test_field_load_upserts_and_recomputes_shut_in(spark):
    stored = [(7, dt.date(2023, 1, 1), "Bonny", "Shell", "Light", Decimal("100.000"), Decimal("150.000"), Decimal("50.000"), "old", "NUPRC", dt.datetime(2023, 2, 1))]
    table = _store_table(spark, stored)
    # made-up report lines: a revision of the stored month (with no production) and a new field
    lines = [(1, "r", "2023-01", "Bonny", "Shell", "Light", "120", "150", None), (2, "r", "2023-01", "Bonny", "Shell", "Light", "140", "150", "  "),
             (3, "r", "2023-01", "Qua", "Exxon", "Qua", "80", None, None)]
    out = {r["field_name"]: r for r in loads.load_fields(table, clean_fields(spark.createDataFrame(lines, FIELDS)), dt.datetime(2024, 1, 1)).collect()}
    assert out["Bonny"]["production_kbd"] == Decimal("140.000") and out["Bonny"]["shut_in_kbd"] == Decimal("10.000")
    assert out["Bonny"]["shut_in_reason"] is None and out["Bonny"]["id"] == 7 and out["Bonny"]["created_at"] == dt.datetime(2023, 2, 1)
    assert out["Qua"]["id"] == 8 and out["Qua"]["shut_in_kbd"] is None and out["Qua"]["created_at"] == dt.datetime(2024, 1, 1)
    before = sorted(map(tuple, table.read().collect()))
    loads.load_fields(table, clean_fields(spark.createDataFrame(lines, FIELDS)), dt.datetime(2025, 1, 1))
    assert sorted(map(tuple, table.read().collect())) == before


def test_field_load_refuses_long_names_and_leaves_the_table(spark):
    table = _store_table(spark, [])
    lines = [(1, "r", "2023-01", "X" * 101, "Op", "G", "1", "2", None)]
    with pytest.raises(ConstraintViolation, match="field_name too_long"):
        loads.load_fields(table, clean_fields(spark.createDataFrame(lines, FIELDS)))
    assert table.latest().version == 0


def test_incremental_load_reads_only_new_lines_and_reruns_clean(spark):
    stored = [(1, dt.date(2023, 1, 1), "Bonny", "Shell", "Light", Decimal("100.000"), Decimal("150.000"), Decimal("50.000"), None, "NUPRC", dt.datetime(2023, 2, 1))]
    table = _store_table(spark, stored)
    quarantine = SnapshotTable(spark, _warehouse(), "field_quarantine")
    schema = FIELDS + ", received_at timestamp_ntz"
    lines = [(1, "r", "2023-01", "Bonny", "Shell", "Light", "90", "150", None, dt.datetime(2023, 1, 20)),
             (2, "r", "2023-02", "Bonny", "Shell", "Light", "95", "150", None, dt.datetime(2023, 3, 2)),
             (3, "r", "2023-02", "Y" * 120, "Shell", "Light", "95", "150", None, dt.datetime(2023, 3, 3))]
    reports = spark.createDataFrame(lines, schema)
    out = loads.incremental_field_load(table, reports, quarantine, dt.datetime(2024, 1, 1))
    got = {(r["production_month"], r["field_name"]): r["production_kbd"] for r in out.collect()}
    assert got == {(dt.date(2023, 1, 1), "Bonny"): Decimal("100.000"), (dt.date(2023, 2, 1), "Bonny"): Decimal("95.000")}
    assert [r["line_id"] for r in quarantine.read().collect()] == [3]
    assert table.latest().watermark == dt.datetime(2023, 3, 3)
    version = table.latest().version
    loads.incremental_field_load(table, reports, quarantine)
    assert table.latest().version == version


def test_a_load_writes_only_the_rows_that_it_changes(spark, monkeypatch):
    months = [dt.date(2023, m, 1) for m in (1, 2, 3)]
    stored = [(i, m, name, "Op", "G", Decimal("10.000"), None, None, None, "NUPRC", dt.datetime(2023, 5, 1))
              for i, (m, name) in enumerate(((m, n) for m in months for n in ("Alder", "Birch", "Cedar")), start=1)]
    table = _store_table(spark, stored)
    # made-up lines of one month: a new value, the value that is stored already, and a new field
    lines = [(1, "r", "2023-02", "Alder", "Op", "G", "12", None, None), (2, "r", "2023-02", "Birch", "Op", "G", "10", None, None), (3, "r", "2023-02", "Dogwood", "Op", "G", "5", None, None)]
    clean = clean_fields(spark.createDataFrame(lines, FIELDS))
    loads.load_fields(table, clean, dt.datetime(2024, 1, 1))
    assert {r["field_name"] for r in spark.read.parquet(table.latest().path).collect()} == {"Alder", "Dogwood"}
    after = {(r["production_month"], r["field_name"]): (r["id"], r["production_kbd"]) for r in table.read().collect()}
    assert len(after) == table.read().count() == 10
    assert after[months[1], "Alder"] == (4, Decimal("12.000")) and after[months[1], "Dogwood"] == (10, Decimal("5.000")) and after[months[0], "Alder"] == (1, Decimal("10.000"))
    loads.load_fields(table, clean, dt.datetime(2024, 2, 1))
    assert spark.read.parquet(table.latest().path).count() == 0
    monkeypatch.setattr("wellspring.sources.snapshots.MOST_CHANGES", 2)
    loads.load_fields(table, clean, dt.datetime(2024, 3, 1))
    assert table.latest().earlier == () and spark.read.parquet(table.latest().path).count() == 10
    again = SnapshotTable(spark, table.path.rsplit("/", 1)[0], table.name)  # read from the log
    assert {(r["production_month"], r["field_name"]): (r["id"], r["production_kbd"]) for r in again.read().collect()} == after


def test_a_future_dated_line_neither_blocks_later_arrivals_nor_undoes_them(spark):
    table = _store_table(spark, [])
    quarantine = SnapshotTable(spark, _warehouse(), "field_quarantine")
    schema = FIELDS + ", received_at timestamp_ntz"
    # made-up lines: the first is dated after every load
    ahead = (1, "r", "2023-02", "Alder", "Op", "G", "10", "50", None, dt.datetime(2029, 12, 9))
    later = (2, "r", "2023-02", "Alder", "Op", "G", "20", "50", None, dt.datetime(2024, 2, 1))
    other = (3, "r", "2023-03", "Alder", "Op", "G", "30", "50", None, dt.datetime(2024, 3, 1))
    seen = []
    for month, lines in enumerate([[ahead], [ahead, later], [ahead, later, other], [ahead, later, other]], start=1):
        out = loads.incremental_field_load(table, spark.createDataFrame(lines, schema), quarantine, dt.datetime(2024, month, 15))
        seen.append(sorted(float(r["production_kbd"]) for r in out.collect()))
    assert seen == [[10.0], [20.0], [20.0, 30.0], [20.0, 30.0]]


def test_new_rows_get_the_load_time_in_any_time_zone(spark):
    from wellspring.operators.stored_rows import key_defaults

    keys = spark.createDataFrame([(dt.date(2023, 1, 1), "Alder"), (dt.date(2023, 1, 1), "Birch")], "production_month date, field_name string")
    store = spark.createDataFrame([(5, dt.date(2023, 1, 1), "Alder", None, None, None, None, None, None, "NUPRC", dt.datetime(2022, 1, 1))], STORE)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = {r["field_name"]: (r["id"], r["is_new"], r["created_at"]) for r in key_defaults(keys, store, dt.datetime(2027, 1, 1)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == {"Alder": (5, False, dt.datetime(2022, 1, 1)), "Birch": (6, True, dt.datetime(2027, 1, 1))}


def test_load_all_skips_an_absent_dataset(spark, sf0001):
    import os
    import shutil

    folder = tempfile.mkdtemp(prefix="wellspring-partial-", dir="/tmp")
    for t in ["series_rows", "field_store"]:
        shutil.copy(os.path.join(sf0001, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    counts = {r["table_name"]: r["row_count"] for r in loads.run_load_all(spark, folder).collect()}
    assert counts["opec_quotas"] == 0 and counts["brent_prices"] > 0
    assert counts["production_by_field"] == spark.read.parquet(os.path.join(folder, "field_store.parquet")).count()


def test_views_register_by_name(spark, sf0001):
    from wellspring.plans.catalog import load_view, register_views

    names = register_views(spark, sf0001)
    assert load_view(spark, "v_national_shut_in_monthly").count() == spark.sql("SELECT * FROM v_national_shut_in_monthly").count() > 0
    assert len(names) == 6


def test_key_defaults_read_the_batch_once(spark, tmp_path):
    from wellspring.operators.stored_rows import FIELD_STORE_SCHEMA, key_defaults

    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    made = dt.datetime(2024, 3, 1)
    store = spark.createDataFrame([(7, jan, "Test 1", None, None, None, None, None, None, "MANUAL", made)], FIELD_STORE_SCHEMA)
    spark.createDataFrame([(jan, "Test 1"), (feb, "Test 1"), (feb, "Test 1")], "production_month date, field_name string").write.parquet(f"{tmp_path}/batch")
    got = key_defaults(spark.read.parquet(f"{tmp_path}/batch"), store, dt.datetime(2027, 1, 1))
    assert got.inputFiles() == []  # the result no longer depends on the batch's files
    rows = sorted((r["production_month"], r["is_new"], r["id"], r["created_at"], r["source"]) for r in got.collect())
    assert rows == [(jan, False, 7, made, "NUPRC"), (feb, True, 8, dt.datetime(2027, 1, 1), "NUPRC")]


def test_upsert_cleans_the_lines_in_one_pass(spark, tmp_path, monkeypatch):
    from wellspring.operators.stored_rows import FIELD_STORE_SCHEMA

    # Made-up report lines; the later one of the month wins.
    columns = "line_id long, report_file string, received_at timestamp_ntz, production_month string, field_name string, operator string, crude_grade string, production_kbd string, nameplate_kbd string, shut_in_reason string"
    lines = [(i, "r.csv", dt.datetime(2024, 2, i), "2024-01", "Test 1", "Op", "Sweet", str(i), "20", None) for i in (1, 2, 2)]
    spark.createDataFrame(lines, columns).write.parquet(f"{tmp_path}/field_reports.parquet")
    spark.createDataFrame([], FIELD_STORE_SCHEMA).write.parquet(f"{tmp_path}/field_store.parquet")
    written = []
    monkeypatch.setattr(loads, "checkpointed", lambda df: written.append(df.columns) or df.checkpoint())
    stored = loads.run_upsert_fields(spark, str(tmp_path)).collect()
    assert [(r["production_kbd"], r["shut_in_kbd"]) for r in stored] == [(Decimal("2.000"), Decimal("18.000"))]
    assert len(written) == 1  # only the last line per key is kept between steps
