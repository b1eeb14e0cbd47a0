"""Ratios and percentages with explicit null and zero handling."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ratio_or_null(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    """``num * scale / den`` as a double; null when either side is null or ``den`` is 0."""
    n, d = _c(num).cast("double"), _c(den).cast("double")
    return F.when(d != 0, n * F.lit(scale) / d)


def ratio_or_zero(num: Column | str, den: Column | str, scale: float = 1.0) -> Column:
    """``num * scale / den`` as a double; 0 when ``den`` is 0 or null or ``num`` is null."""
    return F.coalesce(ratio_or_null(num, den, scale), F.lit(0.0))


def percent_half_up(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``num * 100 / den`` rounded half away from zero, as a double.

    Both sides must be decimals (cast counts with ``.cast("decimal(20,0)")``):
    the quotient is then taken in decimal arithmetic with at least 14
    fractional digits, so a value such as 49.995 is a true tie and rounds to
    50.00, which binary doubles would not guarantee. Null when either side is
    null or ``den`` is 0.
    """
    quotient = F.try_divide(_c(num) * F.lit(Decimal(100)), _c(den))
    return F.round(quotient, places).cast("double")
