"""Batches of documents of similar length, with the least padding.

All documents of a batch are padded to the length of their bucket. The bucket
lengths come from the histogram of all lengths, by dynamic programming.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moradia.llm.text import word_count

# A bucket's documents are numbered in groups of about this size, each a task's work.
GROUP_DOCUMENTS = 20_000


def bucket_lengths(lengths: np.ndarray, counts: np.ndarray, totals: np.ndarray, buckets: int) -> list[int]:
    """The bucket lengths, at most ``buckets``, that need the least padding.

    Takes the histogram in ascending order: each length, its number of
    documents and the sum of their lengths. No other choice pads less. The best
    place for a boundary never moves down as the lengths below it grow, so each
    is sought between those of its neighbours (divide and conquer).
    """
    n = len(lengths)
    documents, tokens = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(totals))
    best = np.full(n + 1, np.inf)
    best[0] = 0
    choices = []
    for _ in range(min(buckets, n)):
        now, choice = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        now[0] = 0
        open_ = [(1, n, 0, n - 1)]
        while open_:
            low, high, first, last = open_.pop()
            if low > high:
                continue
            end = (low + high) // 2
            starts = slice(first, min(end - 1, last) + 1)
            padding = best[starts] + lengths[end - 1] * (documents[end] - documents[starts]) - (tokens[end] - tokens[starts])
            choice[end] = first + np.argmin(padding)
            now[end] = padding[choice[end] - first]
            open_ += [(low, end - 1, first, choice[end]), (end + 1, high, choice[end], last)]
        best = now
        choices.append(choice)
    found, end = [], n
    for choice in reversed(choices):
        if end:
            found.append(int(lengths[end - 1]))
            end = choice[end]
    return sorted(found)


def pack(documents: DataFrame, buckets: int = 12, batch_tokens: int = 65_536) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``bucket_length``, ``batch_id`` and ``position``.

    ``documents`` has ``doc_id`` and ``text``; other columns are not read.
    Tokens are words separated by white space. A batch holds documents of one
    bucket, and its size times the bucket length is ``batch_tokens`` at most,
    save that a longer document is a batch of its own. Null and empty texts
    have length 0 and go to the shortest bucket; repeated rows are each packed.
    """
    lengths = documents.select(F.col("doc_id").cast("long"), word_count(F.col("text")).alias("n_tokens"))
    # One row for each length that occurs.
    histogram = lengths.groupBy(F.col("n_tokens").alias("length")).agg(F.count("*").alias("documents")).toPandas().sort_values("length")
    histogram["tokens"] = histogram["length"] * histogram["documents"]
    bounds = bucket_lengths(*(histogram[c].to_numpy() for c in ("length", "documents", "tokens")), buckets)
    inside = np.searchsorted(bounds, histogram["length"])
    sizes = np.bincount(inside, histogram["documents"], minlength=len(bounds)) if len(histogram) else []
    bucket, groups = F.lit(None).cast("long"), F.lit(1)
    for bound, size in reversed(list(zip(bounds, sizes))):
        bucket = F.when(F.col("n_tokens") <= bound, F.lit(bound).cast("long")).otherwise(bucket)
        groups = F.when(F.col("n_tokens") <= bound, F.lit(int(size // GROUP_DOCUMENTS) + 1)).otherwise(groups)
    placed = lengths.withColumn("bucket_length", bucket).withColumn("group", F.pmod(F.xxhash64("doc_id"), groups).cast("int"))
    number = F.row_number().over(Window.partitionBy("bucket_length", "group").orderBy("doc_id", "n_tokens")) - 1
    room = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("bucket_length", F.lit(1))), F.lit(1))
    return placed.withColumn("number", number).select(
        "doc_id",
        "n_tokens",
        "bucket_length",
        F.concat_ws("-", "bucket_length", "group", F.floor(F.col("number") / room)).alias("batch_id"),
        (F.col("number") % room).cast("int").alias("position"),
    )
