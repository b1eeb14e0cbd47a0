"""Vectors that point in nearly the same direction, by an epsilon grid order join.

Unit vectors whose cosine is ``c`` lie ``sqrt(2 - 2c)`` apart. A grid with cells
of that width is laid on the leading principal directions. The vectors are
sorted by their cells and the sequence is cut into blocks, each with the box
that its vectors fill along these directions. Projection never lengthens a
distance, so blocks whose boxes lie further apart cannot link and never meet.
Inside a task the two sequences are halved again and again, and distant halves
are skipped in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moradia.llm.components import connected_components, smallest_reachable
from moradia.session import new_run_dir

BLOCK_VECTORS = 1024
# Sequences this short are compared whole.
SHORT_SEQUENCE = 256
# Directions of the grid, and vectors they are fitted on. They decide how much
# is skipped, never what links.
GRID_DIRECTIONS = 16
SAMPLE_VECTORS = 4096

_READ = "vec_id long, label string, key binary, vector binary, cells array<int>"
_BLOCK = "block long, label string, low array<double>, high array<double>, ids array<long>, copies array<long>, vectors binary"
# Room for rounding in distances.
ROUNDING = 1e-9


def similar_vectors(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``embeddings`` has ``vec_id`` (unique), ``embedding`` (numbers) and
    ``label``; other columns are not read. Two vectors link when their labels
    and lengths are equal and their cosine, in double precision, is ``cosine``
    or more. Vectors without a label, and those that are null, empty, zero or
    hold a null or non-finite number, have no links, nor have vectors without
    ``vec_id``, which are not kept either. ``n_links`` counts the
    other vectors linked directly, ``component_id`` is the smallest ``vec_id``
    reachable by links, and ``kept`` marks the vector with that id.

    Equal vectors are compared once and counted with their number of copies.
    Repeated rows are copies too, and each gets its row.
    """
    spark = embeddings.sparkSession
    folder = new_run_dir(spark, "vector-join")
    vectors = embeddings.select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>").alias("embedding")
    )
    usable = vectors.where("vec_id is not null and label is not null and size(embedding) > 0")
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + ROUNDING
    directions = principal_directions(usable)
    usable.mapInArrow(_reader(directions, reach), _READ).write.parquet(f"{folder}/read")
    read = spark.read.parquet(f"{folder}/read")

    distinct = read.groupBy("label", "key").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("cells").alias("cells")
    )
    order = ["label", "cells", "first"]
    sequence = distinct.repartitionByRange(*order).sortWithinPartitions(*order)
    sequence.select("label", "first", "copies", "vector").mapInPandas(_cutter(directions), _BLOCK).write.parquet(f"{folder}/blocks")
    blocks = spark.read.schema(_BLOCK).parquet(f"{folder}/blocks")

    pairs = near_blocks(blocks.select("block", "label", "low", "high"), reach)
    sent = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block")).join(blocks, "block")
    compare = _comparer(cosine, directions, reach)
    found = sent.groupBy("a", "b").applyInPandas(compare, "id long, n_links long, low long")
    found.write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")

    components = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    counts = found.groupBy(F.col("id").alias("first")).agg(F.sum("n_links").alias("n"))
    groups = (
        distinct.select("label", "key", "first", "copies")
        .join(counts, "first", "left")
        .join(components.withColumnRenamed("node", "first"), "first", "left")
        .select("label", "key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    linked = read.join(groups, ["label", "key"]).groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def principal_directions(vectors: DataFrame) -> np.ndarray:
    """The leading principal directions of a sample of at most SAMPLE_VECTORS unit vectors."""
    rows = vectors.select("embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toPandas()["embedding"]
    length = max((len(x) for x in rows), default=1)
    units = [u for x in rows if len(x) == length and (u := unit(np.asarray(x, np.float64))) is not None]
    if not units:
        return np.zeros((length, 1))
    centred = np.stack(units) - np.mean(units, axis=0)
    return np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :GRID_DIRECTIONS]


def unit(vector: np.ndarray) -> np.ndarray | None:
    """``vector`` at length 1, or None if it has no direction."""
    if not len(vector) or not np.isfinite(vector).all() or not (largest := np.abs(vector).max()):
        return None
    vector = vector / largest
    return vector / np.sqrt(vector @ vector)


def _reader(directions: np.ndarray, width: float):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for vec_id, label, numbers in zip(*(batch.column(c) for c in ("vec_id", "label", "embedding"))):
                vector = unit(numbers.values.to_numpy(zero_copy_only=False))
                if vector is None:
                    continue
                data = vector.tobytes()
                cells = np.floor(projected(vector[None], directions)[0] / width)
                key = hashlib.blake2b(data, digest_size=16).digest()
                rows.append((vec_id.as_py(), f"{len(vector)}:{label.as_py()}", key, data, cells.astype(int).tolist()))
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["vec_id", "label", "key", "vector", "cells"])

    return read


def projected(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """The vectors along the grid's directions; those of another length than most are all in one place."""
    return vectors @ directions if vectors.shape[1] == len(directions) else np.zeros((len(vectors), directions.shape[1]))


def _cutter(directions: np.ndarray):
    """For mapInPandas: blocks of neighbours in the sorted sequence, each of one label, with their boxes."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for label, rows in frame.groupby("label", sort=False):
                vectors = np.frombuffer(b"".join(rows["vector"])).reshape(len(rows), -1)
                places = projected(vectors, directions)
                steps = np.append(np.linalg.norm(np.diff(places, axis=0), axis=1), np.inf)
                start = 0
                while start < len(rows):
                    # The longest step in its last quarter ends a block, so that few blocks reach across empty space.
                    least = min(start + BLOCK_VECTORS * 3 // 4, len(rows) - 1)
                    end = least + int(np.argmax(steps[least : start + BLOCK_VECTORS])) + 1
                    part = rows.iloc[start:end]
                    yield pd.DataFrame(
                        {
                            "block": [part["first"].min()],
                            "label": [label],
                            "low": [places[start:end].min(axis=0)],
                            "high": [places[start:end].max(axis=0)],
                            "ids": [part["first"].to_numpy()],
                            "copies": [part["copies"].to_numpy()],
                            "vectors": [vectors[start:end].tobytes()],
                        }
                    )
                    start = end

    return cut


def near_blocks(boxes: DataFrame, reach: float) -> DataFrame:
    """Pairs ``a <= b`` of blocks of one label whose boxes lie ``reach`` apart at most.

    The squares of the gaps along all directions add up.
    """
    first, last = F.floor(F.col("low")[0] / reach), F.floor(F.col("high")[0] / reach)
    left = boxes.select("*", F.explode(F.sequence(first - 1, last + 1)).alias("cell"))
    right = boxes.select("*", F.explode(F.sequence(first, last)).alias("cell"))

    def ahead(of: str, other: str) -> Column:
        return F.aggregate(
            F.zip_with(F.col(f"{of}.low"), F.col(f"{other}.high"), lambda low, high: F.pow(F.greatest(low - high, F.lit(0.0)), F.lit(2.0))),
            F.lit(0.0),
            lambda total, gap: total + gap,
        )

    near = ahead("x", "y") + ahead("y", "x") <= reach * reach
    met = left.alias("x").join(right.alias("y"), ["label", "cell"]).where((F.col("x.block") <= F.col("y.block")) & near)
    return met.select(F.col("x.block").alias("a"), F.col("y.block").alias("b")).distinct()


def _comparer(cosine: float, directions: np.ndarray, reach: float):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("block")
        blocks = []
        for row in group.itertuples():
            vectors = np.frombuffer(row.vectors).reshape(len(row.ids), -1)
            blocks.append((np.asarray(row.ids), np.asarray(row.copies), vectors, projected(vectors, directions)))
        (ids, copies, vectors, places), other = blocks[0], blocks[-1]
        across = np.zeros((len(ids), len(other[0])), bool)
        join_sequences(vectors, places, other[2], other[3], cosine, reach, across)
        if len(blocks) == 2:
            ids, copies = np.concatenate([ids, other[0]]), np.concatenate([copies, other[1]])
            linked = np.zeros((len(ids), len(ids)), bool)
            linked[: len(across), len(across) :] = across
            linked |= linked.T
        else:
            linked = across | across.T
            np.fill_diagonal(linked, False)
        some = linked.any(axis=1)
        return pd.DataFrame({"id": ids[some], "n_links": (linked @ copies)[some], "low": ids[smallest_reachable(linked)][some]})

    return compare


def join_sequences(
    a: np.ndarray, a_places: np.ndarray, b: np.ndarray, b_places: np.ndarray, cosine: float, reach: float, linked: np.ndarray
) -> None:
    """Mark in ``linked`` the pairs of two sorted sequences whose cosine is large enough.

    Sequences whose boxes lie more than ``reach`` apart are skipped; others are
    halved until they are short.
    """
    gaps = np.maximum(a_places.min(axis=0) - b_places.max(axis=0), b_places.min(axis=0) - a_places.max(axis=0)).clip(0)
    if gaps @ gaps > reach * reach:
        return
    if max(len(a), len(b)) <= SHORT_SEQUENCE:
        linked[:] = a @ b.T >= cosine
    elif len(a) >= len(b):
        half = len(a) // 2
        join_sequences(a[:half], a_places[:half], b, b_places, cosine, reach, linked[:half])
        join_sequences(a[half:], a_places[half:], b, b_places, cosine, reach, linked[half:])
    else:
        half = len(b) // 2
        join_sequences(a, a_places, b[:half], b_places[:half], cosine, reach, linked[:, :half])
        join_sequences(a, a_places, b[half:], b_places[half:], cosine, reach, linked[:, half:])
