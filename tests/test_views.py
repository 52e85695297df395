"""Views on the small sample field and quota reports, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from wellspring.plans import  series_views

# Sample field rows (made up for the test): name, cleaned operator, grade, nameplate, Jan-Mar 2023 production.
SAMPLE_FIELDS = [
    ("Alder", "Northern Oil", "Alder Light", "200", ["150.0", "160.0", "170.0"]),
    ("Birch", "Delta/Basin", "Birch Blend", "120", ["90.0", "96.0", "99.0"]),
    ("Cedar", "Delta/Basin", "Cedar", "80", ["60.5", "70.5", "73.0"]),
    ("Elm", "Harbour", "Elm", "50", ["38.0", "41.0", "41.0"]),
    ("Fir", "Harbour", "Fir", "40", ["30.0", "33.0", "36.0"]),
]


@pytest.fixture()
def store(spark):
    rows = []
    for name, op, grade, nameplate, months in SAMPLE_FIELDS:
        for m, p in enumerate(months, start=1):
            n, prod = Decimal(nameplate), Decimal(p)
            rows.append((len(rows) + 1, dt.date(2023, m, 1), name, op, grade, prod, n, max(n - prod, Decimal(0)), None, "NUPRC", dt.datetime(2023, 4, 1)))
    schema = ("id long, production_month date, field_name string, operator string, crude_grade string, production_kbd decimal(10,3), "
              "nameplate_kbd decimal(10,3), shut_in_kbd decimal(10,3), shut_in_reason string, source string, created_at timestamp_ntz")
    return spark.createDataFrame(rows, schema)


NATIONAL = "country_code string, production_month date, production_kbd decimal(10,2)"
PRICES = "price_date date, price_usd decimal(10,2)"


def test_lag_counts_rows_and_zero_gives_null(spark):
    months = [dt.date(2020 + (m - 1) // 12, (m - 1) % 12 + 1, 1) for m in range(1, 16) if m != 5]
    values = [Decimal(0) if i == 0 else Decimal(100 + i) for i in range(len(months))]
    national = spark.createDataFrame([("X", m, v) for m, v in zip(months, values)], NATIONAL)
    mpp = series_views.monthly_production_price(national, spark.createDataFrame([], PRICES)).orderBy("production_month").collect()
    assert mpp[11]["production_kbd_prev_year"] is None
    assert mpp[12]["production_kbd_prev_year"] == Decimal(0) and mpp[12]["yoy_change_pct"] is None
    # one month is missing, so twelve rows back is thirteen calendar months back
    assert mpp[13]["production_month"] == dt.date(2021, 3, 1) and mpp[13]["production_kbd_prev_year"] == Decimal(101)
    assert mpp[13]["yoy_change_pct"] == round((113 - 101) / 101 * 100, 2)


def test_rolling_corr_edges(spark):
    months = [dt.date(2020, m, 1) for m in range(1, 8)]
    national = spark.createDataFrame([("X", m, Decimal(100 + i * i)) for i, m in enumerate(months)], NATIONAL)
    prices = spark.createDataFrame([(m, Decimal("50.00")) for m in months[:4]] + [(months[5], Decimal("60.00")), (months[6], Decimal("40.00"))], PRICES)
    mpp = series_views.monthly_production_price(national, prices)
    rolling = series_views.price_production_rolling(mpp).orderBy("production_month").collect()
    assert [r["production_month"] for r in rolling] == months[:4] + months[5:]
    assert all(r["rolling_12m_corr"] is None for r in rolling[:4])
    assert rolling[4]["rolling_12m_corr"] is not None and -1 <= rolling[5]["rolling_12m_corr"] <= 1


QUOTAS = "country_code string, quota_month date, quota_kbd decimal(10,2), actual_kbd decimal(10,2)"


def test_quota_compliance_sample_and_edges(spark):
    actual = [900, 950, 1005, 990, 875, 1100]
    rows = [("QNA", dt.date(2023, m, 1), Decimal(1000), Decimal(a)) for m, a in enumerate(actual, start=1)]
    rows += [("QNA", dt.date(2023, 7, 1), Decimal(0), Decimal(5))]
    national = spark.createDataFrame([("QNA", dt.date(2023, 1, 1), Decimal("1400.00"))], NATIONAL)
    got = series_views.quota_compliance(spark.createDataFrame(rows, QUOTAS), national).orderBy("quota_month").collect()
    assert [float(r["vs_quota_kbd"]) for r in got[:6]] == [-100.0, -50.0, 5.0, -10.0, -125.0, 100.0]
    assert [r["compliance_pct"] for r in got[:6]] == [-10.0, -5.0, 0.5, -1.0, -12.5, 10.0]
    assert got[6]["compliance_pct"] is None
    assert got[0]["eia_production_kbd"] == Decimal("1400.00") and got[1]["eia_production_kbd"] is None


def test_report_lateness_matches_exact_quantiles(spark, sf001):
    import numpy as np
    import pandas as pd

    from registry import RUNNERS
    from wellspring.functions import clean_name, normalize_month

    got = {r["operator"]: r for r in RUNNERS["report_lateness"](spark, sf001).collect()}
    lines = spark.read.parquet(f"{sf001}/field_reports.parquet")
    pdf = lines.select("line_id", clean_name("operator").alias("operator"), normalize_month("production_month").alias("m"), "received_at").toPandas()
    pdf = pdf.drop_duplicates("line_id").dropna(subset=["m"])
    received, month = pd.to_datetime(pdf["received_at"]), pd.to_datetime(pdf["m"])
    pdf["lag"] = (received.dt.year * 12 + received.dt.month) - (month.dt.year * 12 + month.dt.month)
    assert len(got) == pdf["operator"].nunique(dropna=False)
    for op, g in pdf.groupby("operator", dropna=False):
        row = got[None if pd.isna(op) else op]
        lags = np.sort(g["lag"].to_numpy())
        assert row["lines"] == len(lags) and row["max_lag_months"] == lags.max() and row["late_lines"] == (lags > 2).sum()
        # the sketch returns an observed value whose rank is within 1/10000 of the requested one
        for q, col in ((0.5, "median_lag_months"), (0.9, "p90_lag_months")):
            above = np.searchsorted(lags, row[col], side="right") / len(lags)
            below = np.searchsorted(lags, row[col], side="left") / len(lags)
            assert below - 1e-4 - 1 / len(lags) <= q <= above + 1e-4, (op, q)
