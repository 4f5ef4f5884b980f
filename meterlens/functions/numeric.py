"""Numeric column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Machine epsilon of a double: the floor of a MAPE denominator.
DOUBLE_EPS = 2.220446049250313e-16

# Text markers that mean "no value" in uploaded and exported files.
MISSING_MARKERS = ["?", "nan", "n/a", "na", "null", "none", ""]


def round_half_even(col: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, the way NumPy does on doubles.

    ``rint(x * 10^d) / 10^d``; adding 0.0 clears negative zero.  The value is first
    snapped to 10 decimals, so that a sum or mean whose last bits depend on the order
    of addition (which differs between plans and engines) rounds the same way.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.rint(F.round(c, 10) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def is_number(col: Column | str) -> Column:
    """True when a double is neither null nor NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def text_to_double(col: Column | str) -> Column:
    """Lenient text-to-number: trims, treats missing markers and NaN as null."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    parsed = F.when(F.lower(c).isin(MISSING_MARKERS), F.lit(None).cast("double")).otherwise(
        c.try_cast("double"))
    return nan_to_null(parsed)


def pct_change(current: Column, previous: Column) -> Column:
    """100 x (cur - prev) / prev; 0 with no previous or when both are 0; null for x/0."""
    return (F.when(previous.isNull(), F.lit(0.0))
            .when((previous == 0) & (current == 0), F.lit(0.0))
            .when(previous == 0, F.lit(None).cast("double"))
            .otherwise((current - previous) * 100.0 / previous))
