"""Documents whose sets of word shingles are alike, by vertical partitioning.

The order of all shingles (by hash) is cut into fragments, the same for all
documents of about the same size. Two sets that are alike differ in few
shingles, so most of their fragments are identical:

1. Each document names its largest fragments, one more than can differ from a
   similar document. Documents that name the same fragment are neighbours;
   similar documents always are.
2. Passages that many documents quote tie unlike ones together, in ever larger
   neighbourhoods the more documents there are. Where one is large, its
   documents name their rarest fragments instead, which parts it again.
3. Inside each neighbourhood, fragment by fragment, the shingles that pairs
   share are counted, and the counts are summed per pair. The sums give the
   exact similarity.
4. Neighbourhoods of any size are cut into blocks, and each pair of blocks is
   a task of its own. A task returns a few links that tie together what is
   linked in it, never all pairs.

All similarities are ``|A & B| / |A | B|`` in whole percent, so no rounding
decides a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moradia.llm.components import connected_components, smallest_reachable
from moradia.llm.text import mix, pieces, shingle_sets
from moradia.operators.joins import broadcast_if_bounded
from moradia.session import new_run_dir

# The share of its fragments that the largest set of a size class names. With
# more, fragments get larger, but small and empty ones must be named as well,
# and those agree by chance.
NAMED_SHARE = 0.78
# A block of a neighbourhood holds about so many documents and shingles.
BLOCK_DOCUMENTS = 1000
BLOCK_SHINGLES = 1_000_000
# Cells of the table of documents by shingles that is multiplied at once.
TABLE_CELLS = 4_000_000
# Up to so many ids are sent to the texts that they choose; beyond that all texts are shuffled.
SENT_IDS = 1_000_000

_SETS = "doc_id long, n_shingles long, set_a long, set_b long, fragments array<long>, neighbours array<long>"


def near_duplicate_components(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``documents`` has ``doc_id`` (unique) and ``text``; other columns are not
    read. Two documents link when their sets of ``words``-word shingles have a
    similarity of ``percent`` or more. ``component_id`` is the smallest
    ``doc_id`` reachable by links, the document itself included. A null or
    empty text has no shingles and no links; a text shorter than ``words``
    has its whole word sequence as its only shingle. Documents without
    ``doc_id`` link with nothing and have no component; repeated rows each get
    their row.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "ngram-join")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts.mapInArrow(_set_reader(words, percent), _SETS).write.parquet(f"{folder}/sets")
    sets = spark.read.schema(_SETS).parquet(f"{folder}/sets")

    near = connected_components(neighbour_edges(sets)).withColumnRenamed("node", "doc_id")
    near.join(sets.select("doc_id", "n_shingles", "set_a", "set_b"), "doc_id").write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")

    # Equal sets are compared once, as their smallest document.
    equal = near.groupBy("component", "set_a", "set_b").agg(F.min("doc_id").alias("first"), F.min("n_shingles").alias("n"))
    parted(texts, equal.select("component", F.col("first").alias("doc_id"), "n"), words, percent, folder).write.parquet(f"{folder}/parted")
    links = similar_links(texts, spark.read.parquet(f"{folder}/parted"), words, percent)
    copies = near.join(equal, ["component", "set_a", "set_b"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    found = connected_components(links.union(copies)).select(F.col("node").alias("doc_id"), "component")
    return sets.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def neighbour_edges(sets: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` from each document to the smallest one that names the same fragment."""
    local = sets.select(F.col("doc_id").alias("a"), F.explode("neighbours").alias("b"))
    return _tied_by_name(sets).union(local).distinct()


def _tied_by_name(named: DataFrame) -> DataFrame:
    names = named.select("doc_id", F.explode("fragments").alias("fragment"))
    smallest = F.min("doc_id").over(Window.partitionBy("fragment").orderBy("doc_id"))
    return names.select(F.col("doc_id").alias("a"), smallest.alias("b")).where("a <> b")


def parted(texts: DataFrame, members: DataFrame, words: int, percent: int, folder: str) -> DataFrame:
    """``members`` with the neighbourhoods that fill more than one block parted by their rarest fragments.

    Members that are left without a neighbour go.
    """
    spark = texts.sparkSession
    members.join(_blocks(members), "component").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    small, large = (members.where(size).drop("blocks") for size in ("blocks = 1", "blocks > 1"))
    if large.isEmpty():
        return small
    chosen = texts.join(broadcast_if_bounded(large.select("doc_id"), SENT_IDS), "doc_id", "left_semi")
    chosen.mapInArrow(_name_reader(words, percent), "doc_id long, needed int, names array<long>").write.parquet(f"{folder}/names")
    near = connected_components(_tied_by_name(rarest_fragments(spark.read.parquet(f"{folder}/names"))))
    return small.union(near.withColumnRenamed("node", "doc_id").join(large.drop("component"), "doc_id").select(small.columns))


def rarest_fragments(named: DataFrame) -> DataFrame:
    """``doc_id`` and ``fragments``: of the ``needed`` rarest of each row's ``names``, those that others have, too.

    Rarity is an order of names that is the same for all, so similar sets
    still have one in common. A document with enough fragments of its own has none.
    """
    owned = named.withColumn("owner", F.xxhash64("doc_id", "names"))
    names = owned.select("owner", F.explode("names").alias("name"))
    shared = names.groupBy("name").agg(F.count("*").alias("n")).where("n > 1")
    found = names.join(shared, "name").groupBy("owner").agg(F.sort_array(F.collect_set(F.struct("n", "name"))).alias("shared"))
    left = F.greatest(F.lit(0), F.col("needed") - F.size("names") + F.size("shared"))
    return owned.join(found, "owner").select("doc_id", F.slice("shared.name", F.lit(1), left).alias("fragments"))


def fragment_names(n: int, shingles: np.ndarray, percent: int, size_class: int) -> tuple[np.ndarray, int]:
    """Names of the fragments of a set of ``n`` shingles, and by how many of them it finds its neighbours.

    A name holds the fragment's size, its place and its content. Of the
    ``k`` fragments of the class, at most ``d`` differ from those of a similar
    set; so among each set's ``d + 1`` first names, in an order of names that
    is the same for all, at least one is common. Large fragments come first,
    as they rarely agree by chance; empty ones last, and only as far as needed.
    """
    differing = n * (100 - percent) // percent
    k = int(size_class * (100 - percent) / percent / NAMED_SHARE) + 1
    place = (shingles >> np.uint64(32)) * np.uint64(k) >> np.uint64(32)
    heads = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    size = np.diff(np.append(heads, n))
    content = np.add.reduceat(mix(shingles), heads)
    names = _names(size, place[heads], content, size_class)
    if len(names) <= differing:
        empty = np.setdiff1d(np.arange(k, dtype=np.uint64), place[heads])
        names = np.concatenate([names, _names(np.zeros(len(empty), np.int64), empty, np.zeros(len(empty), np.uint64), size_class)])
        names = np.sort(names)[: differing + 1]
    names.sort()
    return names, differing + 1


def _class_names(n: int, shingles: np.ndarray, percent: int) -> list[tuple[np.ndarray, int]]:
    """``fragment_names`` for each size class in which the set may have similar ones."""
    size_class = 1 << n.bit_length()
    classes = [size_class, 2 * size_class] if n * 100 // percent >= size_class else [size_class]
    return [fragment_names(n, shingles, percent, each) for each in classes]


def _names(size: np.ndarray, place: np.ndarray, content: np.ndarray, size_class: int) -> np.ndarray:
    small_last = (255 - np.minimum(size, 255)).astype(np.uint64) << np.uint64(55)
    return small_last | (mix(content + mix(place + np.uint64(size_class << 32))) >> np.uint64(9))


def _set_reader(words: int, percent: int):
    """For mapInArrow: each document's set size, set hashes and fragment names.

    Documents of one piece that name the same fragment become neighbours of the
    smallest of them at once, and only that one passes the name on. A group of
    copies so costs one row per piece and fragment in the shuffle, not one per
    copy, and is a star, not a chain that takes many rounds to walk.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            shingles, bounds = shingle_sets(piece.column("text"), words)
            known = pc.is_valid(piece.column("doc_id")).to_numpy(zero_copy_only=False)
            ids = pc.fill_null(piece.column("doc_id"), 0).to_numpy()
            counts = np.diff(bounds)
            names, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for i in np.flatnonzero(known & (counts > 0)):
                for each, needed in _class_names(int(counts[i]), shingles[bounds[i] : bounds[i + 1]], percent):
                    names.append(each[:needed])
                    owners.append(np.full(len(names[-1]), i))
            names, owners = np.concatenate(names), np.concatenate(owners)
            order = np.lexsort((ids[owners], names))
            names, owners = names[order], owners[order]
            again = np.concatenate([[False], names[1:] == names[:-1]])[: len(names)]
            smallest = owners[~again][np.cumsum(~again) - 1]
            pairs = np.unique(np.stack([owners[again], smallest[again]], axis=1), axis=0)
            pairs = pairs[pairs[:, 0] != pairs[:, 1]]
            first = np.lexsort((names[~again], owners[~again]))
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.array(counts),
                    pa.array(_sums(mix(shingles), bounds)),
                    pa.array(_sums(mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)), bounds)),
                    _lists(owners[~again][first], names[~again][first].astype(np.int64), len(ids)),
                    _lists(pairs[:, 0], ids[pairs[:, 1]], len(ids)),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "fragments", "neighbours"],
            )

    return read


def _name_reader(words: int, percent: int):
    """For mapInArrow: a row for each document and size class with all its fragment names and how many it needs."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            shingles, bounds = shingle_sets(piece.column("text"), words)
            rows = [
                (doc_id, needed, names.astype(np.int64))
                for doc_id, a, b in zip(piece.column("doc_id").to_pylist(), bounds[:-1], bounds[1:])
                if b > a
                for names, needed in _class_names(int(b - a), shingles[a:b], percent)
            ]
            ids, needed, names = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(needed, pa.int32()), pa.array(names, pa.list_(pa.int64()))], names=["doc_id", "needed", "names"]
            )

    return read


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums (modulo 2**64) between ``bounds``."""
    return np.diff(np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])[bounds]).astype(np.int64)


def _lists(owners: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """``values`` as one list for each of ``n`` rows; ``owners`` ascends."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(n + 1)).astype(np.int32)), pa.array(values))


def similar_links(texts: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that tie together the similar documents of each neighbourhood.

    ``members`` has ``component`` (the neighbourhood), ``doc_id`` and ``n``, its
    number of shingles. A large neighbourhood is dealt into blocks by a hash of
    the id, and each document goes to every pair of blocks that has its own.
    """
    placed = members.join(_blocks(members), "component")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    placed = placed.withColumn("own", own).select(
        "doc_id", "component", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    dealt = placed.select("doc_id", "component", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        shingles, bounds = shingle_sets(pa.array(group["text"], pa.string()), words)
        return linked_pairs(group["doc_id"].to_numpy(), shingles, bounds, percent)

    return texts.join(broadcast_if_bounded(dealt, SENT_IDS), "doc_id").groupBy("component", "i", "j").applyInPandas(compare, "a long, b long")


def _blocks(members: DataFrame) -> DataFrame:
    """``component`` and its number of ``blocks``, for each with several members."""
    sizes = members.groupBy("component").agg(F.count("*").alias("m"), F.sum("n").alias("total")).where("m > 1")
    blocks = F.ceil(F.greatest(F.col("m") / BLOCK_DOCUMENTS, F.col("total") / BLOCK_SHINGLES)).cast("int")
    return sizes.select("component", blocks.alias("blocks"))


def linked_pairs(ids: np.ndarray, shingles: np.ndarray, bounds: np.ndarray, percent: int) -> pd.DataFrame:
    """A star of links for each set of documents that similarities tie together.

    Adds up, over fragments of the shingle order, how many shingles each pair
    shares there. Shingles of one document alone are left out first.
    """
    n = len(ids)
    sizes = np.diff(bounds)
    owners = np.repeat(np.arange(n), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    new = np.concatenate([[True], shingles[1:] != shingles[:-1]])[: len(shingles)]
    column = np.cumsum(new) - 1
    common = np.bincount(column, minlength=1)[column] > 1 if len(column) else np.zeros(0, bool)
    owners, new = owners[common], new[common]
    column = np.cumsum(new) - 1
    shared = np.zeros((n, n), np.float32)
    width = max(1, TABLE_CELLS // n)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        fragment = np.zeros((n, min(width, int(column[b - 1]) - start + 1)), np.float32)
        fragment[owners[a:b], column[a:b] - start] = 1
        shared += fragment @ fragment.T
    alike = 100 * shared.astype(np.int64) >= percent * (sizes[:, None] + sizes[None, :] - shared.astype(np.int64))
    alike &= (sizes > 0)[:, None]
    smallest = smallest_reachable(alike)
    tied = smallest != np.arange(n)
    return pd.DataFrame({"a": ids[tied], "b": ids[smallest[tied]]})
