"""Payload validation, the CSV round trip and brute-force checks of the merges."""

from __future__ import annotations

import json
import os

import duckdb
import pandas as pd

from frames import compare
from wellspring.operators.field_cleaning import clean_fields
from wellspring.plans import cleaning_jobs, loads
from wellspring.plans.oracle import reference_sql
from wellspring.sources.payloads import json_series_extract, land_series_payloads, parse_payloads, payload_errors

PAYLOADS = "payload_id long, route string, request_key string, requested_start string, fetched_at timestamp_ntz, http_status int, body string"


def _payload(records):
    return json.dumps({"response": {"total": len(records), "data": records}})


def test_payload_errors_and_value_kinds(spark):
    import datetime as dt

    # made-up API responses, including a deliberately cut-off body

    t = dt.datetime(2020, 1, 1)
    rows = [
        (1, "seriesid", "PX.B1.M", "2010-01", t, 200, _payload([{"period": "2010-02", "value": 44.5}, {"period": "2010-01", "value": "45.1"},
                                                                  {"period": "2010-03", "value": None}, {"period": "2010-04", "value": "NA"},
                                                                  {"period": "2010-05", "value": "--"}])),
        (2, "seriesid", "PX.B1.M", "2010-01", t, 400, json.dumps({"error": "bad request"})),
        (3, "seriesid", "PX.B1.M", "2010-01", t, 200, _payload([])),
        (4, "seriesid", "PX.B1.M", "2010-01", t, 200, '{"response": {"data": [{"period": "2010-01", "va'),
        (5, "seriesid", "PX.B1.M", "2010-01", t, 503, None),
        (6, "seriesid", "PX.B1.M", "2010-01", t, 200, json.dumps({"response": {"total": 0}})),
    ]
    payloads = spark.createDataFrame(rows, PAYLOADS)
    errors = {r["payload_id"]: r["reason"] for r in payload_errors(parse_payloads(payloads)).collect()}
    assert errors == {2: "no_response", 3: "empty_data", 4: "invalid_json", 5: "null_body", 6: "no_data"}
    got = [(r["period"], r["value"]) for r in json_series_extract(parse_payloads(payloads)).collect()]
    assert got == [("2010-01", 45.1), ("2010-02", 44.5)]


def test_newest_valid_fetch_wins_and_ties_go_to_the_larger_id(spark):
    import datetime as dt

    early, late = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    rows = [
        (1, "seriesid", "K", "2010-01", early, 200, _payload([{"period": "2010-01", "value": 1}])),
        (2, "seriesid", "K", "2010-01", late, 200, _payload([{"period": "2010-01", "value": 2}, {"period": "2010-01", "value": 2}])),
        (3, "seriesid", "K", "2010-01", late, 200, _payload([{"period": "2010-01", "value": 3}])),
        (4, "seriesid", "K", "2010-01", dt.datetime(2022, 1, 1), 200, _payload([])),
    ]
    landed = land_series_payloads(spark.createDataFrame(rows, PAYLOADS)).collect()
    assert [(r["payload_id"], r["value"]) for r in landed] == [(3, 3.0)]


def test_text_after_the_body_is_rejected_and_odd_elements_drop_alone(spark):
    import datetime as dt

    # made-up API responses, some deliberately corrupted
    t = dt.datetime(2020, 1, 1)
    good = _payload([{"period": "2010-01", "value": 7}])
    odd = _payload([5, None, "text", [1], {"period": "2010-02", "value": 8, "more": {"a": [1]}}, {"period": "2010-03", "value": {"b": 1}}])
    bodies = [good, good + " trailing", good + good, good + "," + good, good + "]", good + "}", odd, "", "[]", good.replace('"', "'"), f" {good}\n"]
    payloads = spark.createDataFrame([(i, "seriesid", f"K{i}", "2010-01", t, 200, b) for i, b in enumerate(bodies)], PAYLOADS)
    parsed = parse_payloads(payloads)
    assert {r["payload_id"] for r in payload_errors(parsed).collect()} == {1, 2, 3, 4, 5, 7, 8, 9}
    assert [(r["payload_id"], r["period"], r["value"]) for r in json_series_extract(parsed).collect()] == [(0, "2010-01", 7.0), (6, "2010-02", 8.0), (10, "2010-01", 7.0)]


def test_a_newest_fetch_without_numbers_holds_back_older_ones_in_the_stream(spark):
    import datetime as dt
    import tempfile

    from wellspring.sources.snapshots import SnapshotTable
    from wellspring.streaming.payload_stream import apply_payload_batch

    # made-up API responses
    late = (1, "seriesid", "K", "2010-01", dt.datetime(2021, 1, 1), 200, _payload([{"period": "2010-01", "value": "NA"}]))
    early = (2, "seriesid", "K", "2010-01", dt.datetime(2020, 1, 1), 200, _payload([{"period": "2010-01", "value": 1}]))
    base = tempfile.mkdtemp(prefix="wellspring-stream-", dir="/tmp")
    tables = [SnapshotTable(spark, base, name) for name in ("landed", "fetches", "rejects")]
    for batch, row in enumerate([late, early]):
        apply_payload_batch(*tables, spark.createDataFrame([row], PAYLOADS), batch)
    assert tables[0].read().count() == 0


def test_appending_writes_new_rows_only_and_keeps_old_versions(spark):
    import tempfile

    from wellspring.sources.snapshots import SnapshotTable

    base = tempfile.mkdtemp(prefix="wellspring-append-", dir="/tmp")
    table = SnapshotTable(spark, base, "t")
    table.append(spark.range(3))
    before = table.read()
    for _ in range(2):
        table.append(spark.range(2, 5))
    again = SnapshotTable(spark, base, "t")  # read from the log
    assert sorted(r["id"] for r in again.read().collect()) == [0, 1, 2, 3, 4] and before.count() == 3
    assert spark.read.parquet(again.latest().earlier[1]).count() == 2


def test_csv_sink_reads_back_the_same_rows(spark, sf001):
    back = cleaning_jobs.run_csv_sink(spark, sf001).toPandas()
    clean = cleaning_jobs.clean_fields_plan(spark, sf001).toPandas()
    back["shut_in_reason"] = back["shut_in_reason"].fillna("")
    assert not compare(back, clean, list(clean.columns))


def test_upsert_matches_a_brute_force_merge(spark, sf001):
    store = pd.read_parquet(os.path.join(sf001, "field_store.parquet"))
    typed = cleaning_jobs.run_typed_tables(spark, sf001).toPandas()
    merged = loads.run_upsert_fields(spark, sf001).toPandas()
    key = ["production_month", "field_name"]
    winners = typed.sort_values("line_id").drop_duplicates(key, keep="last")
    expected = {tuple(r[k] for k in key): r for _, r in store.iterrows()}
    for _, w in winners.iterrows():
        k = (w["production_month"], w["field_name"])
        expected[k] = {**(expected[k] if k in expected else {}), **{c: w[c] for c in ["operator", "crude_grade", "production_kbd", "nameplate_kbd", "shut_in_reason"]}}
    assert len(merged) == len(expected)
    got = {(r["production_month"], r["field_name"]): r for _, r in merged.iterrows()}
    assert got.keys() == expected.keys()
    for k, e in expected.items():
        g = got[k]
        for c in ["operator", "crude_grade", "production_kbd", "nameplate_kbd", "shut_in_reason"]:
            assert (pd.isna(g[c]) and pd.isna(e[c])) or g[c] == e[c], (k, c)
    assert merged["id"].is_unique
    new_ids = merged[~merged["id"].isin(store["id"])]["id"]
    assert len(new_ids) == len(merged) - len(store) and new_ids.min() > store["id"].max()


def test_national_and_price_loads_match_reference_sql(spark, sf001):
    con = duckdb.connect()
    for t in ["series_rows"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    parts = reference_sql(include_parts=True)
    national = loads.run_load_national(spark, sf001).toPandas()
    prices = loads.run_load_prices(spark, sf001).toPandas()
    assert not compare(national, con.sql(parts["_national_table"]).df(), ["country_code", "production_month", "production_kbd"])
    assert not compare(prices, con.sql(parts["_price_table"]).df(), ["price_date", "price_usd"])
    assert national["id"].is_unique and set(national["source"]) == {"EIA"}


def test_every_line_is_kept_or_rejected(spark, sf001):
    reports = spark.read.parquet(f"{sf001}/field_reports.parquet")
    assert clean_fields(reports).count() + cleaning_jobs.run_field_rejects(spark, sf001).count() == reports.count()
