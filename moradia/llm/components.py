"""Connected components of a graph given by its edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moradia.session import new_run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node id reachable from it, for each node that has an edge.

    ``edges`` has the columns ``a`` and ``b`` (long). Two steps alternate that
    keep components as they are: each node's larger neighbours, then its
    smaller ones, are tied to the smallest neighbour. The edges end as one star
    per component after a number of rounds that grows with the logarithm of
    the longest path. Once each node has one smaller neighbour only, the second
    step would change nothing and is left out. Each round is written to the
    shared folder, so a lost executor costs one round at most.
    """
    folder = new_run_dir(edges.sparkSession, "components")
    current = _kept(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/0")
    step = 0
    while (shape := _shape(current)) != "stars":
        step += 1
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        tied = _with_smallest(both, both.where("b > a")).select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
        if shape == "graph":
            ends = F.explode(F.array("a", "b")).alias("a")
            tied = _with_smallest(tied, tied).select(ends, F.col("m").alias("b")).where("a <> b").distinct()
        current = _kept(tied, f"{folder}/{step}")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(current.select("b", "b").distinct())


def _with_smallest(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """The edges ``moved`` with ``m``, the smallest neighbour of their ``a``."""
    return moved.join(neighbours.groupBy("a").agg(F.min("b").alias("m")), "a")


def _shape(edges: DataFrame) -> str:
    """``graph`` if a larger end has several edges, else ``trees`` if it is a smaller end, too, else ``stars``."""
    ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up"))))
    nodes = edges.select(ends.alias("end")).groupBy("end.node").agg(F.sum("end.up").alias("ups"), F.min("end.up").alias("least"))
    most, inner = nodes.agg(F.max("ups"), F.max(F.expr("ups > 0 AND least = 0"))).first()
    return "graph" if (most or 0) > 1 else "trees" if inner else "stars"


def _kept(edges: DataFrame, path: str) -> DataFrame:
    """The edges as a written table."""
    edges.write.parquet(path)
    return edges.sparkSession.read.schema("a long, b long").parquet(path)


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row reachable by links.

    Ties together the rows of one task's block, so that it can return one link
    per row instead of all pairs.
    """
    n = len(linked)
    smallest = np.arange(n)
    while True:
        lower = np.minimum(smallest, np.where(linked, smallest[None, :], n).min(axis=1, initial=n))
        lower = lower[lower]
        if (lower == smallest).all():
            return smallest
        smallest = lower
