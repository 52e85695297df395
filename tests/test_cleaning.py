"""Cleaning operators on small made-up report lines, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wellspring.operators import field_cleaning as fc
from wellspring.operators import series_cleaning as sc
from wellspring.operators.headers import MissingColumns, require_columns
from wellspring.operators.stored_rows import distinct_lines, typed_tables
from wellspring.plans.operator_views import report_lateness

SERIES = "line_id long, file_name string, series_id string, period string, value string"


def test_first_kept_duplicate_and_audit_counts(spark):
    # made-up series file: one period delivered three times, the first too high
    rows = [
        (1, "raw/PX.B1.M/a.csv", "PX.B1.M", "2021-01", "999"),
        (2, "raw/PX.B1.M/a.csv", "PX.B1.M", "2021-01", "60"),
        (3, "raw/PX.B1.M/a.csv", "PX.B1.M", "2021-01", "70"),
        (4, "raw/PX.B1.M/a.csv", "PX.B1.M", "2021-02", "4.99"),
        (5, "raw/PX.B1.M/a.csv", "PX.B1.M", "2021-03", "5"),
        (6, "raw/PX.B1.M/a.csv", "PX.B1.M", "2021-04", "250"),
        (7, "raw/PX.B1.M/a.csv", "PX.B1.M", "2021-05", "250.01"),
        (8, "raw/PX.B1.M/a.csv", "PX.B1.M", "2021-06-01", "50"),
        (9, "raw/PX.B1.M/a.csv", "PX.B1.M", "2021-07", "n/a"),
    ]
    cleaned = sc.clean_series_lines(spark.createDataFrame(rows, SERIES))
    kept = {(r["period"], r["value"]) for r in cleaned.kept.collect()}
    assert kept == {(dt.date(2021, 1, 1), 60.0), (dt.date(2021, 3, 1), 5.0), (dt.date(2021, 4, 1), 250.0)}
    audit = sc.cleaning_audit(cleaned).first().asDict()
    assert audit == {"file_name": "raw/PX.B1.M/a.csv", "series_id": "PX.B1.M", "loaded": 9, "bad_date": 1, "non_numeric": 1,
                     "too_low": 1, "too_high": 2, "duplicate": 1, "kept": 3}
    rejected = {r["line_id"]: r["reason"] for r in cleaned.rejected.collect()}
    assert rejected == {1: "too_high", 3: "duplicate", 4: "too_low", 7: "too_high", 8: "bad_date", 9: "non_numeric"}


def test_files_are_cleaned_on_their_own(spark):
    rows = [(1, "a", "PR.X.M", "2021-01", "500"), (2, "b", "PR.X.M", "2021-01", "600")]
    kept = sc.clean_series(spark.createDataFrame(rows, SERIES))
    assert kept.count() == 2


FIELDS = ("line_id long, report_file string, production_month string, field_name string, operator string, crude_grade string, "
          "production_kbd string, nameplate_kbd string, shut_in_reason string")


def _field_rows():
    # made-up report lines covering each rejection rule and a repeated copy
    return [
        (1, "r.csv", "2023-01", " bonny ", "shell/SPDC", "bonny light ", "120", "100", None),
        (2, "r.csv", "junk", "Bonny", "Shell", "Light", "1", "2", None),
        (3, "r.csv", "2023-01", None, "Shell", "Light", "1", "2", None),
        (4, "r.csv", "2023-01", "Bonny", "Shell", "Light", "n/a", "2", None),
        (5, "r.csv", "2023-01", "Bonny", "Shell", "Light", "2000.5", "2", None),
        (6, "r.csv", "2023-02", "Bonny", None, None, "50", "NaN", "  leak "),
        (6, "r.csv", "2023-02", "Bonny", None, None, "50", "NaN", "  leak "),
        (7, "r.csv", "2023-03", "Bonny", "Shell", "Light", "-0.1", "2", None),
    ]


def test_clean_fields_and_rejects_partition_the_lines(spark):
    reports = spark.createDataFrame(_field_rows(), FIELDS)
    clean = fc.clean_fields(reports).orderBy("line_id").collect()
    assert [r["line_id"] for r in clean] == [1, 6, 6]
    first = clean[0]
    assert (first["field_name"], first["operator"], first["crude_grade"], first["shut_in_kbd"], first["shut_in_reason"]) == (
        "Bonny", "Shell/Spdc", "Bonny Light", 0.0, "")
    assert clean[1]["nameplate_kbd"] is None and clean[1]["shut_in_kbd"] is None and clean[1]["shut_in_reason"] == "leak"
    rejects = {r["line_id"]: r["reason"] for r in fc.field_rejects(reports).collect()}
    assert rejects == {2: "bad_month", 3: "no_field_name", 4: "bad_production", 5: "production_out_of_range", 7: "production_out_of_range"}
    assert len(clean) + len(rejects) == reports.count()


def _parsings(df) -> int:
    """How often the optimised plan parses a report month."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("[yyyy-MM-dd'T'HH:mm:ss]")


def test_each_line_is_parsed_once(spark):
    assert _parsings(fc.clean_fields(spark.createDataFrame(_field_rows(), FIELDS))) == 1


def test_typed_rows_are_freed_of_copies_once(spark):
    reports = spark.createDataFrame(_field_rows(), FIELDS)
    typed = typed_tables(fc.clean_fields(distinct_lines(reports)))
    assert typed._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [line_id") == 1
    assert sorted(r["line_id"] for r in typed.collect()) == [1, 6]


def test_report_lateness_parses_months_once(spark):
    reports = spark.createDataFrame(_field_rows(), FIELDS).withColumn("received_at", F.lit("2023-06-01").cast("timestamp_ntz"))
    assert _parsings(report_lateness(reports)) == 1


def test_field_revisions_counts_copies_once(spark):
    rows = [(1, "r", "2023-01", "F", "O", "G", "10", None, None), (1, "r", "2023-01", "F", "O", "G", "10", None, None),
            (5, "r", "2023-01", "f ", "O", "G", "12.5", None, None), (9, "r", "2023-02", "F", "O", "G", "3", None, None)]
    rev = fc.field_revisions(fc.clean_fields(spark.createDataFrame(rows, FIELDS))).collect()
    assert len(rev) == 1
    r = rev[0]
    assert (r["reports"], r["first_line_id"], r["last_line_id"], r["first_production"], r["last_production"], r["change_kbd"]) == (2, 1, 5, 10.0, 12.5, 2.5)


def test_quota_cleaning_keeps_missing_measures(spark):
    schema = "line_id long, country_code string, quota_month string, quota_kbd string, actual_kbd string"
    rows = [(1, " qna", "2023-01", " 2,315 ", "1388.4kbd"), (2, "QNA", "Q2 2023", "1", "1"), (3, "QNA", "2023-02", "0", "—"), (4, "QNA", "2023-03", "100", "90")]
    clean = fc.clean_quotas(spark.createDataFrame(rows, schema)).orderBy("line_id").collect()
    assert [(r["line_id"], r["country_code"], r["quota_kbd"], r["actual_kbd"]) for r in clean] == [
        (1, "QNA", None, None), (3, "QNA", 0.0, None), (4, "QNA", 100.0, 90.0)]
    summary = fc.quota_summary(fc.clean_quotas(spark.createDataFrame(rows, schema))).first()
    assert summary["rows"] == 3 and summary["avg_compliance_pct"] == pytest.approx(-10.0)


def test_headers_are_normalised_and_required(spark):
    df = spark.createDataFrame([(1, "2023-01", "F", "O", "G", "1", "2")],
                               "line_id long, ` Production Month ` string, `Field Name` string, operator string, crude_grade string, production_kbd string, nameplate_kbd string")
    out = require_columns(df, "field_reports")
    assert "production_month" in out.columns and "field_name" in out.columns and "shut_in_reason" in out.columns
    with pytest.raises(MissingColumns, match="operator"):
        require_columns(df.drop("operator"), "field_reports")
