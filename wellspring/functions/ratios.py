"""Exact decimal ratios and correlation.

Percentages are rounded half up from the exact quotient, computed on integer
units, so no intermediate rounding can flip a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_WIDE_INT = DecimalType(38, 0)


def in_units(c: Column, scale: int) -> Column:
    """A decimal of the given scale as an exact integer count of 10^-scale units."""
    return (c * F.lit(10**scale)).cast(_WIDE_INT)


def half_up_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half up (away from zero) to ``places``, as double.

    Both arguments are integer-valued decimals. NULL when either is NULL or the
    denominator is 0. Uses ``floor((2|a|·10^p + |b|) / 2|b|) / 10^p`` with the sign restored.
    """
    a = numerator.cast(_WIDE_INT)
    b = denominator.cast(_WIDE_INT)
    scaled = (F.lit(2 * 10**places).cast(_WIDE_INT) * F.abs(a) + F.abs(b)).cast(_WIDE_INT)
    divisor = (F.lit(2).cast(_WIDE_INT) * F.abs(b)).cast(_WIDE_INT)
    # Floor division without any rounding step: subtract the remainder first.
    quotient = ((scaled - F.pmod(scaled, divisor)) / divisor).cast(_WIDE_INT)
    signed = F.when((a < 0) != (b < 0), -quotient).otherwise(quotient)
    return F.when(b != 0, (signed.cast(_WIDE_INT) / F.lit(10**places)).cast("double"))


def pearson_from_sums(n: Column, sx: Column, sy: Column, sxy: Column, sxx: Column, syy: Column) -> Column:
    """Pearson r from exact decimal sums; NULL for one pair or a zero variance.

    The covariance and variance numerators are exact, so a constant series
    gives exactly zero variance and NULL rather than an error or noise.
    """
    cov = n * sxy - sx * sy
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    r = cov.cast("double") / (F.sqrt(vx.cast("double")) * F.sqrt(vy.cast("double")))
    return F.when((n > 1) & (vx > 0) & (vy > 0), r)
