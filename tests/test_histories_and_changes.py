"""Series versions, reporting gaps, load counts and change reports against plain Python on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from wellspring.operators.series_cleaning import clean_series
from wellspring.plans import loads
from wellspring.plans.change_views import price_lead_correlation, production_change_drivers
from wellspring.plans.load_audit import run_load_batch_counts, series_batches
from wellspring.plans.reporting_gaps import reporting_gaps
from wellspring.plans.series_history import run_series_history, series_history
from wellspring.plans.series_views import national_batch, price_batch, series_kept

LINES = "line_id long, file_name string, series_id string, period string, value string"
REPORTS = "line_id long, report_file string, production_month string, field_name string, operator string, crude_grade string, production_kbd string, nameplate_kbd string, shut_in_reason string"


def month(i: int) -> dt.date:
    return dt.date(2020 + i // 12, i % 12 + 1, 1)


@pytest.fixture(scope="module")
def deliveries() -> list[tuple]:
    """Twenty files of two series, with repeated, returning, missing and unusable values."""
    rng, rows = random.Random(3), []
    for file in range(20):
        series = ["PX.B1.M", "PR.AAA.M"][file % 2]
        for i in rng.sample(range(6), 5):
            value = rng.choice(["120", "130", "130.001", "n/a", "1"]) if file != 8 else "n/a"
            rows.append((len(rows), f"raw/{file}.csv", series, month(i).strftime("%Y-%m"), value))
    return rows


def replay(rows: list[tuple]) -> tuple[dict, dict]:
    """Files loaded one after the other: the versions of each key, and (rows, new keys, old keys) of each file."""
    versions, counts, done = defaultdict(list), {}, set()
    for _, file, series, period, value in rows:
        counts.setdefault(file, [0, 0, 0])
        if value in ("n/a", "1") or (file, period) in done:
            continue
        done.add((file, period))
        found = versions[series, dt.date.fromisoformat(period + "-01")]
        counts[file][0] += 1
        counts[file][2 if found else 1] += 1
        if not found or found[-1][0] != round(float(value), 2):
            found.append((round(float(value), 2), file))
    return versions, counts


def test_history_equals_a_replay_of_the_files(spark, deliveries):
    expected = {}
    for (series, period), found in replay(deliveries)[0].items():
        for i, (value, file) in enumerate(found):
            expected[series, period, i + 1] = (value, file, found[i + 1][1] if i + 1 < len(found) else None)
    got = series_history(clean_series(spark.createDataFrame(deliveries, LINES))).collect()
    assert {(r["series_id"], r["period"], r["version"]): (float(r["value"]), r["from_file"], r["to_file"]) for r in got} == expected
    assert any(version > 2 for *_, version in expected)


def test_current_versions_are_the_stored_tables(spark, sf001):
    current = run_series_history(spark, sf001).where("to_file is null")
    kept = series_kept(spark, sf001)
    prices = {(r["price_date"], r["price_usd"]) for r in price_batch(kept).collect()}
    assert {(r["period"], r["value"]) for r in current.where("series_id = 'PX.B1.M'").collect()} == prices
    national = {(f"PR.{r['country_code']}.M", r["production_month"], r["production_kbd"]) for r in national_batch(kept).collect()}
    assert {(r["series_id"], r["period"], r["value"]) for r in current.where("series_id like 'PR.%'").collect()} == national


def test_batch_counts_equal_loading_file_by_file(spark, deliveries):
    got = {r["batch"]: [r["rows_upserted"], r["keys_inserted"], r["keys_replaced"]] for r in series_batches(spark.createDataFrame(deliveries, LINES)).collect()}
    assert got == replay(deliveries)[1] and got["raw/8.csv"] == [0, 0, 0]


def test_inserted_keys_add_up_to_the_loaded_tables(spark, sf0001):
    inserted = Counter()
    for r in run_load_batch_counts(spark, sf0001).collect():
        assert r["status"] == "loaded" or r["rows_upserted"] == r["keys_inserted"] == r["keys_replaced"] == 0
        inserted[r["table_name"]] += r["keys_inserted"]
    inserted["production_by_field"] += spark.read.parquet(os.path.join(sf0001, "field_store.parquet")).count()
    assert {r["table_name"]: r["row_count"] for r in loads.run_load_all(spark, sf0001).collect()} == inserted


def test_gaps_join_both_spellings_of_a_name(spark):
    lines = [("2020-01", "Élan", "5"), ("2020-02", " ÉLAN ", "6"), ("2020-03", "élan", "n/a"), ("2020-03", "élan", "-1"), ("2020-05", "Élan", "7"),
             ("2020-07", "Élan", "n/a"), ("2019-12", "Élan", None), ("2020-01", "Other", "5"), ("2021-01", "Other", "5"), ("2020-01", None, "5"), ("bad", "Other", "5")]
    rows = [(i, "f", m, name, None, None, kbd, None, None) for i, (m, name, kbd) in enumerate(lines)]
    got = reporting_gaps(spark.createDataFrame([*rows, rows[2]], REPORTS)).collect()
    assert {tuple(r) for r in got} == {("Élan", dt.date(2020, 3, 1), dt.date(2020, 4, 1), 2, 1), ("Other", dt.date(2020, 2, 1), dt.date(2020, 12, 1), 11, 0)}


@pytest.mark.parametrize("factor", [1, 7])
def test_lead_correlation_equals_numpy(spark, factor):
    rng = random.Random(5)
    price = {i: rng.randint(20, 90) for i in range(40) if i not in (7, 21)}
    output = {"AAA": {i: rng.randint(200, 900) for i in range(38) if i != 11}, "BBB": {i: 500 for i in range(30)}, "CCC": {3: 400}}
    prices = spark.createDataFrame([(month(i), v * factor) for i, v in price.items()], "price_date date, price_usd int")
    national = spark.createDataFrame([(c, month(i), v) for c, found in output.items() for i, v in found.items()], "country_code string, production_month date, production_kbd int")
    got = {(r["country_code"], r["lag_months"]): (r["pairs"], r["corr"]) for r in price_lead_correlation(national, prices).collect()}
    assert len(got) == 39
    for (country, lag), (pairs, corr) in got.items():
        made = output[country]
        both = [((price[i] - price[i - 1]) / price[i - 1], (made[i + lag] - made[i + lag - 1]) / made[i + lag - 1])
                for i in price if i - 1 in price and i + lag in made and i + lag - 1 in made]
        assert pairs == len(both)
        assert (corr is None) if country != "AAA" else corr == pytest.approx(np.corrcoef(*zip(*both))[0, 1], abs=1e-9)


def test_drivers_add_up_to_the_change_of_the_month(spark):
    rows = [(month(0), "a", 10), (month(0), "b", 5), (month(12), "a", 7), (month(12), "c", None), (month(13), "a", 1), (month(24), "c", 0), (month(36), "c", 4)]
    store = spark.createDataFrame(rows, "production_month date, field_name string, production_kbd int").selectExpr("production_month", "field_name", "cast(production_kbd as decimal(10,3)) production_kbd")
    got = {(r["production_month"], r["field_name"]): (r["status"], float(r["change_kbd"]), r["contribution_pct"]) for r in production_change_drivers(store).collect()}
    assert got == {
        (month(12), "a"): ("continuing", -3, -20), (month(12), "b"): ("stopped", -5, pytest.approx(-100 / 3)), (month(12), "c"): ("started", 0, 0),
        (month(24), "a"): ("stopped", -7, -100), (month(24), "c"): ("continuing", 0, 0), (month(36), "c"): ("continuing", 4, None),
    }
