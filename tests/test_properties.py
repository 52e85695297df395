"""Properties checked on many generated values against plain-Python statements of the same rules."""

from __future__ import annotations

import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from wellspring.functions import clean_name, coerce_numeric
from wellspring.functions.ratios import half_up_ratio
from wellspring.operators.ids import assign_dense_ids

# Generated strings mix ASCII, letters with diacritics, a combining mark, digits, punctuation and spaces.
ALPHABET = list("abcXYZ") + ["é", "Ọ", "ñ", "́", "ß"] + list("09/&-' .,") + ["\t", " "]


def _strings(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def test_clean_name_matches_python_title_of_stripped_text(spark):
    values = _strings(400, 7)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = [r[0] for r in df.orderBy("i").select(clean_name("s")).collect()]
    assert got == [v.strip().title() for v in values]


NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def test_coerce_numeric_matches_a_regex_and_float(spark):
    rng = random.Random(11)
    pieces = ["1", "23", ".", "e", "E", "+", "-", "5", " ", "d", ",", "0"]
    values = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 7))) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = [r[0] for r in df.orderBy("i").select(coerce_numeric("s")).collect()]
    expected = [float(v.strip()) if NUMBER.fullmatch(v.strip()) else None for v in values]
    assert got == expected


def test_half_up_ratio_matches_decimal_rounding(spark):
    rng = random.Random(3)
    pairs = [(rng.randint(-10**9, 10**9), rng.choice([rng.randint(1, 10**6), -rng.randint(1, 999)])) for _ in range(500)]
    pairs += [(2325, 100), (-2325, 100), (5, 10), (-5, 10), (15, 100)]
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a long, b long")
    got = [r[0] for r in df.orderBy("i").select(half_up_ratio(F.col("a"), F.col("b"), 2)).collect()]
    expected = [float((Decimal(a) / Decimal(b)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for a, b in pairs]
    assert got == expected


def test_dense_ids_follow_key_order_whatever_the_partitioning(spark):
    rng = random.Random(5)
    keys = [(f"F{rng.randint(0, 10**6):07d}", rng.randint(1, 12)) for _ in range(3000)]
    keys = sorted(set(keys))
    expected = {k: 100 + i + 1 for i, k in enumerate(keys)}
    for parts in (1, 7, 32):
        df = spark.createDataFrame(keys, "field_name string, m int").repartition(parts)
        got = {(r["field_name"], r["m"]): r["id"] for r in assign_dense_ids(df, ["field_name", "m"], 100).collect()}
        assert got == expected
