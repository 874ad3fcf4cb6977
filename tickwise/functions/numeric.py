"""Null-safe arithmetic used by every feature.

Division by zero gives NULL (never an error or infinity), NaN is treated as
missing, and rounding scales then rounds half to even, which is how the
feature files have always been rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def nan_to_null(x: Column | str) -> Column:
    x = col(x)
    return F.when(~F.isnan(x), x)


def finite(x: Column | str) -> Column:
    """x, or NULL where it is NaN or infinite."""
    x = col(x)
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def div(a: Column | str, b: Column | str) -> Column:
    """a / b, NULL when b is 0 or either side is NULL."""
    return F.try_divide(col(a), col(b))


def rel(a: Column | str, b: Column | str) -> Column:
    """Relative difference (a - b) / b."""
    return div(col(a) - col(b), col(b))


def ratio_change(a: Column | str, b: Column | str) -> Column:
    """a / b - 1."""
    return div(col(a), col(b)) - F.lit(1.0)


def rnd(x: Column | str, digits: int) -> Column:
    """Scale by 10^digits, round half to even, scale back (0.5015 -> 0.501 at 3)."""
    scale = float(10 ** digits)
    return F.rint(col(x) * F.lit(scale)) / F.lit(scale)
