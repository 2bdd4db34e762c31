"""Arithmetic shared by reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a, b) -> Column:
    """Exact integer quotient of non-negative integers (no floating point on the way)."""
    x = _col(a).cast("decimal(38,0)")
    y = _col(b).cast("decimal(38,0)")
    return ((x - F.pmod(x, y)) / y).cast("long")


def percent_half_up(part, whole) -> Column:
    """``100 * part / whole`` rounded half up to 2 decimals, as a double; NULL if whole = 0.

    Rounding is done in integers, ``(20000 * part + whole) div (2 * whole)``, so the
    result never depends on how an engine rounds a decimal or binary half.
    """
    n = _col(part).cast("long")
    t = _col(whole).cast("long")
    hundredths = int_div(F.lit(20000) * n + t, F.lit(2) * t)
    return F.when(t > 0, hundredths.cast("double") / F.lit(100.0))
