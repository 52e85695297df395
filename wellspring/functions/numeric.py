"""Numeric coercion of raw measure text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, NumericType

from wellspring.functions.text import strip_edges

# An optional sign, digits with at most one decimal point (digits on at least
# one side), then an optional exponent. Anything else is not a number.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def coerce_numeric(c: Column | str) -> Column:
    """Text to double, NULL unless the stripped text is a plain decimal number.

    The regex guard matters: an unguarded cast accepts ``12d`` and ``NaN``. Most text
    is a number as it stands; only the rest is stripped.
    """
    text = F.col(c) if isinstance(c, str) else c
    s = strip_edges(text)
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double")).when(s.rlike(PLAIN_NUMBER), s.try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """Replace NaN by NULL; Spark orders NaN above every number, so do this before filters."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def numeric_value(c: Column | str, dtype: DataType) -> Column:
    """Coerce a raw value column that is either text or already numeric."""
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(dtype, NumericType):
        return nan_to_null(col.cast("double"))
    return coerce_numeric(col)


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Round half up (ties away from zero) to the column scale; NULL when it overflows."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(DecimalType(precision, scale))
