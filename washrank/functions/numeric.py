"""Rounding and ratios that behave the same on every engine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column, decimals: int) -> Column:
    """Round to ``decimals`` places, halves to even, on the scaled double
    (``rint(x * 10^d) / 10^d``)."""
    scale = float(10**decimals)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def percent(part: Column, whole: Column) -> Column:
    """100 x part / whole; 0 when whole is 0."""
    return F.coalesce(F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double")), F.lit(0.0))


def quantise(col: Column, decimals: int = 12) -> Column:
    """Snap a computed double to a fixed grid before it is ranked, so that
    values equal up to float noise tie."""
    return round_half_even(col, decimals)
