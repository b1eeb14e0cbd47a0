"""Exact duplicates of texts, by content hash, with the bytes compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """``text`` without spaces, tabs, line feeds, form feeds, vertical tabs and carriage returns; null is empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def _digest(text: Column) -> Column:
    """SHA-256 of ``text``; never null, so that joins need not test it."""
    return F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b""))


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``documents`` has ``doc_id`` (unique) and ``text``; other columns are not
    read. Texts are equal when they are identical without white space; null
    counts as empty, so all empty texts are one group. Of equal texts the one
    with the most characters stays, then the one with the smallest ``doc_id``.

    Texts are grouped by a 128-bit hash and, within it, by their bytes, so a
    collision never joins two texts. Each task sends one copy of a text at
    most, whatever the size of its group; documents then find their group by
    hashes alone.
    """
    text = without_white_space(F.col("text"))
    hashed = documents.select(
        F.col("doc_id").cast("long"),
        F.length(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("length"),
        text.alias("text"),
    )
    # One number that is largest for the longest text, then for the smallest id.
    wide, long_max, two_64 = "decimal(38,0)", F.lit(str((1 << 63) - 1)), F.lit(str(1 << 64))
    rank = F.col("length").cast(wide) * two_64.cast(wide) + (long_max.cast(wide) - F.col("doc_id").cast(wide))
    groups = (
        hashed.select(F.unhex(F.md5("text")).alias("hash"), "text", rank.cast(wide).alias("rank"))
        .groupBy("hash", "text")
        .agg(F.max("rank").alias("rank"), F.count("*").alias("group_size"))
        .select(
            _digest(F.col("text")).alias("digest"),
            (long_max.cast(wide) - F.col("rank") % two_64.cast(wide)).cast("long").alias("keep_id"),
            "group_size",
        )
    )
    return (
        hashed.select("doc_id", _digest(F.col("text")).alias("digest"))
        .join(groups, "digest")
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id") == F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )
