"""Comparison of query results as multisets of rows, with tolerances for doubles."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd

# Columns holding rounded correlations may differ by one unit in the 4th place.
CORRELATION_COLUMNS = {"rolling_12m_corr", "corr"}


def _norm(value):
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return None
    if value is pd.NaT:
        return None
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        return value.date().isoformat() if value.time() == dt.time(0) else value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return float(value)
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in frame.itertuples(index=False, name=None)]


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, column: str) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        tol = 1.000001e-4 if column in CORRELATION_COLUMNS else 1e-9 * max(1.0, abs(a), abs(b))
        return abs(float(a) - float(b)) <= tol
    return a == b


def compare(spark_frame: pd.DataFrame, reference: pd.DataFrame, columns: list[str]) -> list[str]:
    """Differences between two results, ignoring row order; empty when they agree."""
    ours = sorted(rows_of(spark_frame[columns]), key=_key)
    theirs = sorted(rows_of(reference[columns]), key=_key)
    problems = []
    if len(ours) != len(theirs):
        problems.append(f"row count {len(ours)} != {len(theirs)}")
    for i, (a, b) in enumerate(zip(ours, theirs)):
        bad = [c for c, x, y in zip(columns, a, b) if not _close(x, y, c)]
        if bad:
            problems.append(f"row {i}: {bad}: {a} != {b}")
            if len(problems) > 8:
                break
    return problems
