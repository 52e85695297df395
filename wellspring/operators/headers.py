"""Header normalisation and the required-column check that runs before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUIRED_COLUMNS = {
    "field_reports": ["production_month", "field_name", "operator", "crude_grade", "production_kbd", "nameplate_kbd"],
    "quota_reports": ["quota_month", "quota_kbd", "actual_kbd"],
}
OPTIONAL_TEXT_COLUMNS = {"field_reports": ["shut_in_reason"]}


def normalize_header(name: str) -> str:
    """Strip, lower-case and turn each space into an underscore."""
    return name.strip().lower().replace(" ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*[normalize_header(c) for c in df.columns])


def missing_columns(df: DataFrame, table: str) -> list[str]:
    present = set(df.columns)
    return [c for c in REQUIRED_COLUMNS[table] if c not in present]


class MissingColumns(Exception):
    def __init__(self, table: str, columns: list[str]):
        self.table = table
        self.columns = columns
        super().__init__(f"{table} lacks required columns: {', '.join(columns)}")


def require_columns(df: DataFrame, table: str) -> DataFrame:
    """Normalised headers with optional columns added as blank; raises naming any missing column."""
    df = normalize_headers(df)
    missing = missing_columns(df, table)
    if missing:
        raise MissingColumns(table, missing)
    for c in OPTIONAL_TEXT_COLUMNS.get(table, []):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df
