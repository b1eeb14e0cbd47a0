"""Differences between two exports of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moradia.operators.joins import broadcast_if_bounded

# The keys are cut into ranges, each with a fingerprint: so many ranges at least, and no range with more keys than this.
KEY_RANGES = 100_000
KEYS_PER_RANGE = 32
# Up to so many ranges that differ are broadcast.
SENT_RANGES = 2_000_000

CHANGED, ADDED, REMOVED = "alterado", "novo", "removido"


def diff_exports(before: DataFrame, after: DataFrame, key: str, ranges: int = KEY_RANGES) -> DataFrame:
    """Every cell that differs between two exports: ``key``, ``tipo``, ``coluna``, ``antes`` and ``depois``.

    Both have the same columns and one row for each ``key``, a whole number that
    is never null. A changed cell gives a row with its column and both values as
    text (null equals null); a row in one export only gives one row of ``tipo``
    ``novo`` or ``removido``, without column and values.

    Each range of keys gets a fingerprint of its rows in both exports together,
    in which equal rows cancel out. Only rows of ranges that differ are
    compared, so two large exports with few differences are read twice but
    hardly shuffled. Ranges stay as narrow when the exports grow, so the share
    of rows to compare does not grow with them.
    """
    columns = [c for c in before.columns if c != key]
    sides = [df.select(key, *columns) for df in (before, after)]
    first, last = sides[0].select(key).union(sides[1].select(key)).agg(F.min(key), F.max(key)).first()
    width = min((int(last or 0) - int(first or 0)) // ranges + 1, KEYS_PER_RANGE)
    place = F.floor((F.col(key).cast("decimal(20,0)") - F.lit(int(first or 0))) / F.lit(width)).cast("bigint")

    values = [F.col(key), *columns, *(F.isnull(c) for c in columns)]
    marks = [
        side.select(place.alias("range"), F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"), F.lit(sign).alias("rows"))
        for side, sign in zip(sides, (-1, 1))
    ]
    sums = marks[0].union(marks[1]).groupBy("range").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("rows").alias("rows"))
    differing = broadcast_if_bounded(sums.where("a <> 0 OR b <> 0 OR rows <> 0").select("range"), SENT_RANGES)
    old, new = (
        side.withColumn("range", place).join(differing, "range", "left_semi").select(key, F.struct(*columns).alias(name))
        for side, name in zip(sides, ("old", "new"))
    )

    def row(kind: str, *cells: Column) -> Column:
        cells = cells or (F.lit(None),) * 3
        return F.struct(F.lit(kind).alias("tipo"), *(c.cast("string").alias(n) for c, n in zip(cells, ("coluna", "antes", "depois"))))

    changes = [
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), row(CHANGED, F.lit(c), F.col(f"old.{c}"), F.col(f"new.{c}"))) for c in columns
    ]
    rows = F.when(F.isnull("old"), F.array(row(ADDED))).when(F.isnull("new"), F.array(row(REMOVED))).otherwise(F.array_compact(F.array(*changes)))
    return old.join(new, key, "full").select(key, F.inline(rows))
