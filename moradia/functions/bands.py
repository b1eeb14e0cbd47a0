"""Income-band expressions."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from moradia.rules import BAND_LABEL_SUBSTRINGS, BAND_LABELS, BAND_LIMITS


def income_band(
    income: Column | str,
    limits: Sequence[Decimal] = BAND_LIMITS,
    labels: Sequence[str] = BAND_LABELS,
) -> Column:
    """Band of a monthly income by inclusive upper limits; null income gives null.

    With limits (2640, 4400): up to 2640 (negatives included) is the first
    band, up to 4400 the second, anything above the third. The comparison is
    exact on the decimal value.
    """
    if len(labels) != len(limits) + 1:
        raise ValueError("need one more band label than limits")
    c = F.col(income) if isinstance(income, str) else income
    expr = None
    for limit, label in zip(limits, labels):
        cond = c <= F.lit(Decimal(limit))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.when(c.isNotNull(), F.lit(labels[-1]))
    return F.when(c.isNotNull(), expr.otherwise(F.lit(labels[-1])))


def declared_band(label: Column | str, tests: Sequence = BAND_LABEL_SUBSTRINGS) -> Column:
    """Canonical band named by a free-text label, or null if none matches.

    The label is lower-cased (no accent folding) and tested for substrings in
    order; the first band with a matching substring wins. Padding does not
    matter because only substrings are tested.
    """
    c = F.col(label) if isinstance(label, str) else label
    lowered = F.lower(c)
    expr = None
    for band, needles in tests:
        cond = None
        for needle in needles:
            hit = lowered.contains(F.lit(needle))
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return expr
