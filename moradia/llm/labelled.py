"""Bounded samples of labelled documents, for models that are trained on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def training_texts(documents: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, rows: int) -> DataFrame:
    """``label`` and ``text`` of at most ``rows`` labelled documents outside the fold ``held_out``.

    The documents are chosen by a hash of their id, so a rerun takes the same
    ones. Only ids and labels are compared to choose them; since there are at
    most ``rows``, they are broadcast to find their texts. A document labelled
    more than once counts once, with its largest label; null labels are left out.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label")).dropna()
    known = known.where(fold(F.col("doc_id"), folds) != held_out).groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")


def in_one_task(sample: DataFrame) -> DataFrame:
    """The rows of a bounded sample in one partition, in an order that a rerun repeats."""
    return sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
