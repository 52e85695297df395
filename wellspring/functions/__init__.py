"""Column-level building blocks: text, numbers, dates and exact ratios."""

from wellspring.functions.dates import normalize_month, parse_period
from wellspring.functions.numeric import coerce_numeric, nan_to_null, to_decimal
from wellspring.functions.ratios import half_up_ratio, in_units, pearson_from_sums
from wellspring.functions.text import clean_name, clean_reason_staged, clean_reason_stored, strip_edges

__all__ = [
    "clean_name",
    "clean_reason_staged",
    "clean_reason_stored",
    "coerce_numeric",
    "half_up_ratio",
    "in_units",
    "nan_to_null",
    "normalize_month",
    "parse_period",
    "pearson_from_sums",
    "strip_edges",
    "to_decimal",
]
