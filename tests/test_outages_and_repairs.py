"""Outages, decline curves, the audit of the stored table and repaired report lines on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pytest

from wellspring.plans import loads
from wellspring.plans.decline import field_decline_rates
from wellspring.plans.outages import outage_episodes
from wellspring.plans.store_audit import stored_field_audit
from wellspring.sources.snapshots import SnapshotTable

STORE = "field_name string, production_month date, production_kbd decimal(10,3), nameplate_kbd decimal(10,3), shut_in_kbd decimal(10,3), shut_in_reason string"


def row(name, month, production, nameplate=100, reason=None):
    off = None if nameplate is None else max(nameplate - production, 0)
    return (name, dt.date.fromisoformat(f"{month}-01"), *(None if v is None else Decimal(v) for v in (production, nameplate, off)), reason)


def test_outages_end_at_the_first_other_month(spark):
    rows = [
        row("Alder", "2023-11", 70, reason=" Fire "), row("Alder", "2023-12", 50, reason="theft"), row("Alder", "2024-01", 75),  # exactly a quarter is none
        row("Alder", "2024-02", 0, reason="FIRE"), row("Alder", "2024-04", 0), row("Birch", "2024-02", 5, None), row("Cedar", "2024-02", 0, 0),
        row("Dogwood", "2024-02", 60, reason="b"), row("Dogwood", "2024-02", 60, reason="a"),
    ]
    got = {(r["field_name"], str(r["outage_start"])[:7]): (str(r["outage_end"])[:7], r["months"], float(r["lost_kbbl"]), r["cause"], r["status"]) for r in outage_episodes(spark.createDataFrame(rows, STORE)).collect()}
    assert got == {
        ("Alder", "2023-11"): ("2023-12", 2, 30 * 30 + 50 * 31, "theft", "ended"), ("Alder", "2024-02"): ("2024-02", 1, 2900, "fire", "open"),
        ("Alder", "2024-04"): ("2024-04", 1, 3000, None, "open"), ("Dogwood", "2024-02"): ("2024-02", 1, 80 * 29, "a", "open"),
    }


@pytest.mark.parametrize("factor", [1, 3])
def test_decline_from_the_latest_peak(spark, factor):
    falling = [row("Alder", f"{2020 + m // 12}-{m % 12 + 1:02d}", Decimal(factor * 1024) / 2 ** (m // 12), None) for m in (0, 12, 24, 48)]
    others = [row("Alder", "2019-01", 1, None), row("Birch", "2020-01", 9, None), row("Birch", "2020-05", 9, None), row("Birch", "2020-06", 0, None), row("Cedar", "2020-01", 0, None)]
    got = {r["field_name"]: r for r in field_decline_rates(spark.createDataFrame(falling + others, STORE)).collect()}
    assert set(got) == {"Alder", "Birch"}
    assert got["Alder"]["months_fitted"] == 4 and math.isclose(got["Alder"]["annual_factor"], 0.5) and math.isclose(got["Alder"]["forecast_kbd"], factor * 32)
    assert got["Birch"]["peak_month"] == dt.date(2020, 5, 1) and got["Birch"]["annual_factor"] is None and got["Birch"]["forecast_kbd"] is None


def test_upserting_what_the_audit_lists_empties_it(spark, sf0001, tmp_path):
    path = os.path.join(sf0001, "field_store.parquet")
    reports, store = spark.read.parquet(os.path.join(sf0001, "field_reports.parquet")), spark.read.parquet(path)
    found = stored_field_audit(reports, store)
    assert {r[0] for r in found.select("status").distinct().collect()} == {"missing", "outdated"}
    table = loads.seeded_field_table(SnapshotTable(spark, str(tmp_path), "fields"), path)
    listed = loads.typed_field_rows(loads.clean_fields(reports.join(found.select("line_id"), "line_id", "left_semi")))
    loads.change_fields(table, loads.field_winners(listed), store.agg({"created_at": "max"}).first()[0])
    assert stored_field_audit(reports, table.read()).count() == 0
    assert stored_field_audit(reports, store.limit(0)).count() == 0
