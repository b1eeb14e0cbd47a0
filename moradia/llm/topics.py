"""Topics of texts, found from the words that they share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moradia.llm.text import LETTER_OR_DIGIT, mix, pieces, words

TOPICS = 20
# Words are told apart by this many hash values, and summed up in vectors of SIZE numbers.
WORD_HASHES = 1 << 16
SIZE = 256
# The length of all vectors. They hold whole numbers and their products stay below
# 2**24, so that sums are exact and do not depend on how rows are dealt to tasks.
LENGTH = 1000
# Texts from which the first centres are chosen; all texts then move them.
START_TEXTS = 400
ROUNDS = 30
# The centres are settled once a round makes the texts less than this much more like them.
LEAST_GAIN = 0.005


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and word hash of each distinct word of each text."""
    hashes, first = words(texts, LETTER_OR_DIGIT)
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    pairs = np.unique(rows * WORD_HASHES + (hashes % np.uint64(WORD_HASHES)).astype(np.int64))
    return pairs // WORD_HASHES, pairs % WORD_HASHES


def word_weights(documents: DataFrame) -> np.ndarray:
    """The weight of each word hash: the logarithm of how rare it is among all texts; 0 if one text alone has it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(WORD_HASHES + 1, np.int64)  # the last one counts texts
        for piece in pieces(batches, "text"):
            rows, hashed = _distinct_words(piece.column("text"))
            found[:-1] += np.bincount(hashed, minlength=WORD_HASHES)
            found[-1] += len(np.unique(rows))
        there = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(found[there])], names=["word", "texts"])

    texts = np.zeros(WORD_HASHES + 1)
    counted = documents.select(F.col("text").cast("string")).mapInArrow(count, "word long, texts long")
    for word, n in counted.groupBy("word").agg(F.sum("texts")).collect():  # at most WORD_HASHES + 1
        texts[word] = n
    return np.where(texts[:-1] > 1, np.log(max(texts[-1], 1) / np.maximum(texts[:-1], 1)), 0)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """The vectors at LENGTH in whole numbers; those of length 0 stay."""
    lengths = np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    return np.rint(np.divide(vectors * LENGTH, lengths, out=np.zeros(vectors.shape), where=lengths > 1e-9))


def word_vector(text: Column, weights: np.ndarray) -> Column:
    """The weighted words of a text as a vector in bytes; all zeros if it shares no telling word with others."""
    scrambled = mix(np.arange(WORD_HASHES, dtype=np.uint64) + np.uint64(1))
    place = (scrambled % np.uint64(SIZE)).astype(np.int64)
    signed = weights * np.where(scrambled >> np.uint64(63), 1, -1)

    @F.arrow_udf("binary")
    def vectors(texts: pa.Array) -> pa.Array:
        found: list[bytes] = []
        for piece in pieces(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), "text"):
            rows, hashed = _distinct_words(piece.column("text"))
            sums = np.bincount(rows * SIZE + place[hashed], signed[hashed], minlength=piece.num_rows * SIZE)
            found.extend(row.tobytes() for row in _scaled(sums.reshape(-1, SIZE)).astype(np.int16))
        return pa.array(found, pa.binary())

    return vectors(text.cast("string"))


def _matrix(vectors: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.int16).reshape(-1, SIZE).astype(np.float32)


def _first_centres(vectors: np.ndarray) -> np.ndarray:
    """Up to TOPICS of the vectors, chosen at random but rather far from each other."""
    rng = np.random.default_rng(5)
    chosen, nearest = [], np.full(len(vectors), -np.inf)
    far = np.ones(len(vectors))
    while len(chosen) < TOPICS and far.sum() > 0:
        chosen.append(rng.choice(len(vectors), p=far / far.sum()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
        far = np.maximum(1 - nearest.astype(float) / LENGTH**2, 0)
        far[far < 0.01] = 0
    return vectors[chosen]


def topic_centres(described: DataFrame) -> np.ndarray:
    """The centres of the topics, by spherical k-means over every ``vector`` of ``described``, which also has ``doc_id``."""
    telling = described.where(F.col("vector") != F.lit(bytes(2 * SIZE)))
    start = telling.orderBy(F.xxhash64("doc_id"), "vector").select("vector").limit(START_TEXTS).collect()
    centres, before = _first_centres(_matrix([bytes(row[0]) for row in start])), 0
    for _ in range(ROUNDS if len(centres) else 0):

        def add_up(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            sums, likeness = np.zeros((len(centres), SIZE), np.int64), 0
            for batch in batches:
                vectors = _matrix(batch.column("vector").to_pylist())
                products = vectors @ centres.T
                nearest = products.argmax(axis=1)
                likeness += int(products.max(axis=1).astype(np.int64).sum())
                for topic in range(len(centres)):
                    sums[topic] += vectors[nearest == topic].sum(axis=0, dtype=np.float64).astype(np.int64)
            totals = np.append(sums.ravel(), likeness)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], names=["place", "total"])

        totals = np.zeros(centres.size + 1, np.int64)
        summed = telling.select("vector").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total"))
        for place, total in summed.collect():  # one row for each number of each centre
            totals[place] = total
        moved = _scaled(totals[:-1].reshape(-1, SIZE).astype(float)).astype(np.float32)
        centres = np.where(moved.any(axis=1, keepdims=True), moved, centres)
        if totals[-1] <= before * (1 + LEAST_GAIN):
            break
        before = totals[-1]
    return centres


def nearest_topic(vector: Column, centres: np.ndarray) -> Column:
    """The number of the nearest centre as a string; '(none)' for a vector of zeros."""

    @F.arrow_udf("string")
    def nearest(vectors: pa.Array) -> pa.Array:
        matrix = _matrix(vectors.to_pylist())
        if not len(centres):
            return pa.array(["(none)"] * len(matrix), pa.string())
        return pa.array([str(n) if any_word else "(none)" for n, any_word in zip((matrix @ centres.T).argmax(axis=1), matrix.any(axis=1))], pa.string())

    return nearest(vector)
