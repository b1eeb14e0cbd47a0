"""Spelling variants of words, grouped by dense prefix and suffix comparisons.

Two words are near if one inserted, deleted or replaced character turns one
into the other. Then the characters that they share at the front and at the
back make up all but one of the longer word, which tables of characters tell
for many pairs at once:

1. Words are cut into parts. Near words are equal outside the part in which
   they differ, so only words that are equal outside some part are compared.
2. Such words form tiles, two blocks of limited size each, however many words
   agree. A task compares all pairs of its tiles as padded tables.
3. Each word takes its most frequent near word as its form, and follows forms
   to the root of its group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moradia.session import new_run_dir

# Parts into which a word is cut. More parts mean smaller tiles, but more of them for each word.
PARTS = 4
# Words in a block of a tile, and characters of all its words.
BLOCK_WORDS = 512
BLOCK_CHARACTERS = 1 << 20
# Words that a task compares, over many tiles.
TASK_WORDS = 200_000
# Pairs in a table that is compared at once.
TABLE_CELLS = 1 << 21

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column) -> Column:
    """The words of a text: runs of letters up to U+00FF as they stand; null for a null text."""
    return F.regexp_extract_all(text, F.lit("([A-Za-zÀ-ÿ]+)"), F.lit(1))


def lower_ascii(word: Column) -> Column:
    """``word`` with A-Z in lower case and all else unchanged."""
    plain = F.octet_length(word) == F.length(word)
    return F.when(plain, F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def group_spellings(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """One row per frequent word: ``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root``.

    ``words`` has a column ``word`` with one row for each occurrence; other
    columns are not read. Words of fewer than ``min_length`` characters or
    ``min_count`` occurrences ``n``, and nulls, are left out. ``n_near`` counts the
    near words. ``form`` is the near word with most occurrences ``form_n`` (of
    equals, the first by code point) if that is ``ratio`` (2 or more) times ``n``
    or more, else null. ``root`` is the last word reached by following forms,
    the word itself without a form. Very long words are compared whole.
    """
    if ratio < 2:
        raise ValueError("forms could lead in a circle with a ratio below 2")
    spark = words.sparkSession
    folder = new_run_dir(spark, "spellings")
    word = F.col("word").cast("string")
    counts = words.select(word.alias("word")).where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counts.where(F.col("n") >= min_count).write.parquet(f"{folder}/words")
    counts = spark.read.schema("word string, n long").parquet(f"{folder}/words")

    best = F.min(F.struct((-F.col("best_n")).alias("n"), F.col("best").alias("word"))).alias("best")
    near = near_words(counts).groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    is_form = -F.col("best.n") >= F.col("n") * ratio
    counts.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.word")).alias("form"),
        F.when(is_form, -F.col("best.n")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    found = roots(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), folder)
    return forms.join(found, "word", "left").withColumn("root", F.coalesce("root", "word"))


def near_words(counts: DataFrame) -> DataFrame:
    """Near words found in each tile: ``word``, how many (``n_near``), and the most frequent (``best``, ``best_n``).

    ``counts`` has distinct words and their ``n``. Each near pair is found in
    exactly one tile: that of the part in which the words first differ.
    """
    length = F.length("word")
    # A word meets those as long as itself or shorter, and those one longer.
    keys = []
    for longer in (0, 1):
        for part in range(PARTS):
            size = length + longer
            head, tail = F.floor(size * part / PARTS).cast("int"), F.floor(size * (part + 1) / PARTS).cast("int")
            rest = F.xxhash64(F.left("word", head), F.lit("|"), F.right("word", size - tail))
            keys.append(F.struct(size.alias("size"), F.lit(part).alias("part"), rest.alias("rest")))
    keyed = counts.select("word", "n", F.inline(F.array(*keys)))
    groups = keyed.groupBy("size", "part", "rest").agg(F.count("*").alias("members")).where("members > 1")
    members = groups.agg(F.sum("members")).first()[0] or 0

    block = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.lit(BLOCK_CHARACTERS) / F.col("size")))
    groups = groups.withColumn("blocks", F.ceil(F.col("members") / block).cast("int"))
    placed = keyed.join(groups, ["size", "part", "rest"]).withColumn("own", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tile = F.xxhash64("size", "part", "rest", F.least("own", "other"), F.greatest("own", "other"))
    side = F.signum(F.col("other") - F.col("own")).cast("int")  # 1 for the first block, -1 for the second, 0 in a tile of one block
    dealt = placed.select("word", "n", "size", "part", tile.alias("tile"), side.alias("side"))
    task = F.pmod("tile", F.lit(members // TASK_WORDS + 1))
    return dealt.withColumn("task", task).groupBy("task").applyInArrow(compare_tiles, "word string, n_near long, best string, best_n long")


def compare_tiles(rows: pa.Table) -> pa.Table:
    """The near words of each word in the tiles of one task."""
    words = np.array(rows.column("word").to_pylist(), object)
    n, size, part, tile, side = (rows.column(c).to_numpy() for c in ("n", "size", "part", "tile", "side"))
    found = [(np.zeros(0, np.int64),) * 3]
    for length in np.unique(size):
        own = np.flatnonzero(size == length)
        own = own[np.lexsort((part[own], tile[own]))]
        text = words[own].astype(f"U{length}")
        rank = np.empty(len(own), np.int64)
        order = np.lexsort((text, -n[own]))
        rank[order] = np.arange(len(own))
        ahead = _characters(text, length)
        back = _characters(np.array([w[::-1] for w in words[own]], f"U{length}"), length)
        long = np.char.str_len(text) == length
        bounds = np.flatnonzero(np.concatenate([[True], (tile[own][1:] != tile[own][:-1]) | (part[own][1:] != part[own][:-1]), [True]]))
        width = 1 << np.ceil(np.log2(np.diff(bounds))).astype(int)
        for w in np.unique(width):
            starts, ends = bounds[:-1][width == w], bounds[1:][width == w]
            step = max(1, TABLE_CELLS // int(w * w))
            for k in range(0, len(starts), step):
                at = starts[k : k + step, None] + np.arange(w)
                there = at < ends[k : k + step, None]
                at = np.minimum(at, len(own) - 1)
                near = _near(ahead, back, long, at, there, side[own], part[own][starts[k : k + step]], length)
                count = near.sum(axis=2)
                best = np.where(near, rank[at][:, None, :], len(own)).min(axis=2)
                hit = count > 0
                found.append((own[at[hit]], count[hit], own[order[best[hit]]]))
    word, count, best = (np.concatenate(x) for x in zip(*found))
    return pa.table({"word": pa.array(words[word], pa.string()), "n_near": count, "best": pa.array(words[best], pa.string()), "best_n": n[best]})


def _characters(text: np.ndarray, length: int) -> np.ndarray:
    """A row of code points for each word, padded with zeros."""
    return text.view(np.uint32).reshape(len(text), length)


def _near(ahead, back, long, at, there, side, part, length) -> np.ndarray:
    """For tiles given by their rows ``at``: which pairs are one edit apart and first differ in the tile's part."""
    # Of two blocks, only pairs across are compared.
    pairs = there[:, :, None] & there[:, None, :] & (long[at][:, :, None] | long[at][:, None, :])
    pairs &= (side[at][:, :, None] != side[at][:, None, :]) | (side[at] == 0)[:, :, None]
    front, shared = _common(ahead[at], pairs), _common(back[at], pairs)
    first, after = length * part // PARTS, length * (part + 1) // PARTS
    return pairs & (front < length) & (front + shared >= length - 1) & (front >= first[:, None, None]) & (front < after[:, None, None])


def _common(rows: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """How many first characters each pair of a tile's words shares."""
    same, count = pairs.copy(), np.zeros(pairs.shape, np.int32)
    for k in range(rows.shape[2]):
        same &= rows[:, :, None, k] == rows[:, None, :, k]
        count += same
    return count


def roots(links: DataFrame, folder: str) -> DataFrame:
    """``word`` and the last word that links lead to, from each word's next one in ``root``.

    Every round doubles the steps that a link spans, and is written to
    ``folder``, so a lost executor costs one round at most.
    """
    spark, step = links.sparkSession, 0
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        path = f"{folder}/roots-{step}"
        links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).write.parquet(path)
        links, step = spark.read.parquet(path), step + 1
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")
