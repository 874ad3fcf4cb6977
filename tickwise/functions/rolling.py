"""Trailing-window statistics over row frames with a full-window guard.

``ma(x, n, w)`` is the mean of the last n rows including the current one and is
NULL unless all n values are present, the way a rolling mean with a minimum
period of n behaves. Window specs share one partition and order per time
frame, so Spark evaluates all frames of a layer in one Window operator.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tickwise.functions.numeric import col, div


def _frame(w: WindowSpec, n: int) -> WindowSpec:
    return w.rowsBetween(-(n - 1), 0)


def full(x: Column | str, n: int, w: WindowSpec) -> Column:
    """True when the last n rows (this one included) all hold a value."""
    return F.count(col(x)).over(_frame(w, n)) == n


def ma(x: Column | str, n: int, w: WindowSpec) -> Column:
    return F.when(full(x, n, w), F.avg(col(x)).over(_frame(w, n)))


def total(x: Column | str, n: int, w: WindowSpec) -> Column:
    return F.when(full(x, n, w), F.sum(col(x)).over(_frame(w, n)))


def sd(x: Column | str, n: int, w: WindowSpec) -> Column:
    """Sample standard deviation of the last n rows."""
    return F.when(full(x, n, w), F.stddev_samp(col(x)).over(_frame(w, n)))


def rmax(x: Column | str, n: int, w: WindowSpec) -> Column:
    return F.when(full(x, n, w), F.max(col(x)).over(_frame(w, n)))


def rmin(x: Column | str, n: int, w: WindowSpec) -> Column:
    return F.when(full(x, n, w), F.min(col(x)).over(_frame(w, n)))


def pct(x: Column | str, k: int, w: WindowSpec) -> Column:
    """x / (x k rows back) - 1."""
    return div(col(x), F.lag(col(x), k).over(w)) - F.lit(1.0)


def diff(x: Column | str, k: int, w: WindowSpec) -> Column:
    return col(x) - F.lag(col(x), k).over(w)
