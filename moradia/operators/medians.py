"""Exact medians of very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moradia.operators.joins import is_bounded

# The median is sought between these shares of a group's rows, found by a sketch with a tenth of their distance as error.
AROUND = (0.499, 0.501)
ACCURACY = 10_000


def medians(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """``keys`` and the median of ``value`` (not null) as a double, ``name``, for each group of ``df``.

    The median of an even number of values is the mean of the middle two. A
    first pass sketches two values close to the median on either side. A second
    one counts the rows below them and, by value, those between: only these few
    are sorted, so a group may hold any share of the table. Null keys are values
    of their own. The result is marked for broadcast if it is small.
    """
    ready = F.broadcast if is_bounded(df.select(*keys).distinct()) else (lambda groups: groups)
    around = df.groupBy(*keys).agg(F.percentile_approx(value, list(AROUND), ACCURACY).alias("_around"), F.count("*").alias("_rows"))
    near = by_group(df, ready(around), keys)
    # Everything below the lower value counts as one.
    point = F.when(F.col(value) >= F.col("_around")[0], F.col(value))
    counted = near.where(F.col(value) <= F.col("_around")[1]).groupBy(*keys, "_rows", point.alias("_point")).agg(F.count("*").alias("_n"))
    last = F.sum("_n").over(Window.partitionBy(*keys).orderBy(F.col("_point").asc_nulls_first()))
    ranked = counted.select(*keys, "_rows", "_point", last.alias("_last"), (last - F.col("_n")).alias("_before"))
    # Places of the middle rows, counted from 1.
    middle = [F.floor((F.col("_rows") + 1) / 2), F.floor(F.col("_rows") / 2) + 1]
    a, b = (F.max(F.when((F.col("_before") < at) & (at <= F.col("_last")), F.col("_point"))).cast("double") for at in middle)
    return ready(ranked.groupBy(*keys).agg(((a + b) / 2).alias(name)))


def by_group(df: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with the other columns of its group's row in ``groups``; null keys match."""
    renamed = groups.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    return df.join(renamed, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]).drop(*(f"_of_{k}" for k in keys))
