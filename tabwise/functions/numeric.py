"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def parse_plain_decimal(text: Column) -> Column:
    """Double value of ``text`` after trimming spaces, or null when it is not a plain decimal."""
    t = F.trim(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.cast("double"))


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Round by scaling, rounding half to even on the scaled double, and unscaling.

    ``rint`` works on the binary double, so 1.015 (stored just below) gives 1.01.
    """
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def days_to_years(days: Column) -> Column:
    """Whole years from a negative day offset: ceil(days / -365.25)."""
    return F.ceil(days / F.lit(-365.25))
