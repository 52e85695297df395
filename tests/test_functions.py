"""Column functions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wellspring.functions import clean_name, clean_reason_staged, clean_reason_stored, coerce_numeric, normalize_month, parse_period
from wellspring.functions.ratios import half_up_ratio


def _one(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r["out"] for r in df.select("i", expr(F.col("s")).alias("out")).orderBy("i").collect()]


def test_parse_period_is_strict(spark):
    got = _one(spark, ["2021-04", "2021-4", "2021-04-17", "2021-13", "2021-00", " 2021-04", "Apr-2021", "04/2021", "", None], parse_period)
    assert got == [dt.date(2021, 4, 1), dt.date(2021, 4, 1)] + [None] * 8


def test_normalize_month_accepted_forms(spark):
    accepted = ["2021-04", "2021-04-17", "04/2021", "Apr-2021", "April 2021", "2021/04", "2021/4/17", "4/17/2021",
                "2021-04-01T00:00:00", "apr 2021", "APRIL 2021", "17 April 2021", "  2021-04 ", "\t2021-4 "]
    assert _one(spark, accepted, normalize_month) == [dt.date(2021, 4, 1)] * len(accepted)


def test_normalize_month_rejects(spark):
    rejected = ["junk", "2021-13", "2021-00", "2021-02-30", "Q2 2021", "Sept 2021", "Sept 20xx", "n/a", "TBD", "-", "", None,
                "2021-04-01T25:00:00", "20211-04", "2021-004"]
    assert _one(spark, rejected, normalize_month) == [None] * len(rejected)


def test_coerce_numeric(spark):
    got = _one(spark, ["1e3", " 5 ", "+.5", "5.", "-1.8520e+02", "1,200", "12d", "NaN", "n/a", "", ".", "e3", "1.2.3", None], coerce_numeric)
    assert got == [1000.0, 5.0, 0.5, 5.0, -185.2] + [None] * 9


def test_clean_name_restarts_after_any_non_letter(spark):
    got = _one(spark, ["abc/DEF x-y o'k 2nd", "  VELMORA/KPJV\t", "pelham-doyle e&p", "Ébene", "Ńdeze", None, ""], clean_name)
    assert got == ["Abc/Def X-Y O'K 2Nd", "Velmora/Kpjv", "Pelham-Doyle E&P", "Ébene", "ŃDeze", None, ""]


def test_reasons_staged_and_stored(spark):
    values = ["  pipeline leak  ", None, "   ", "\t", "Force majeure"]
    assert _one(spark, values, clean_reason_staged) == ["pipeline leak", "", "", "", "Force majeure"]
    assert _one(spark, values, clean_reason_stored) == ["pipeline leak", None, None, None, "Force majeure"]


def test_half_up_ratio_breaks_ties_away_from_zero(spark):
    df = spark.createDataFrame([(2325, 100), (-2325, 100), (1, 3), (2, 3), (5, 0), (None, 4)], "a long, b long")
    got = [r[0] for r in df.select(half_up_ratio(F.col("a"), F.col("b"), 1)).collect()]
    assert got == [23.3, -23.3, 0.3, 0.7, None, None]


def test_a_month_text_is_parsed_by_one_pattern(spark):
    plan = spark.createDataFrame([("04/2021",)], "s string").select(normalize_month("s").alias("month"))._jdf.queryExecution().analyzed().toString()
    assert plan.count("try_to_date") == 1
