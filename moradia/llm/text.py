"""Words, lines and their hashes for many texts at once.

The functions work on the UTF-8 bytes of a whole Arrow batch as numpy arrays,
so a task spends no Python time per word. Texts are read in pieces of a few
megabytes to bound memory; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

PIECE_BYTES = 1 << 21

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_class(chars: bytes) -> np.ndarray:
    """Table of 256 booleans: which byte values are in ``chars``."""
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


SPACE = byte_class(b" \t\n\x0b\x0c\r")
LETTER_OR_DIGIT = byte_class(bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# A fixed random 64-bit value for each lower-cased byte.
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose texts hold ``limit`` bytes or are a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` in a row, and where each text starts (one more for the end); null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values; a run never crosses a text's bounds."""
    padded = np.zeros(len(inside) + 1, dtype=bool)
    padded[:-1] = inside
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[bounds] = True
    before = np.concatenate([[False], padded[:-1]]) & ~edge
    starts = np.flatnonzero(padded & ~before)
    after = np.concatenate([padded[1:] & ~edge[1:], [False]])
    return starts, np.flatnonzero(padded & ~after) + 1


def span_hashes(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, with A-Z read as a-z."""
    powers = np.full(len(flat) + 1, _MULTIPLIER)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[flat] * powers[:-1], out=sums[1:])
    back = np.full(len(flat) + 1, _INVERSE)
    back[0] = 1
    np.cumprod(back, out=back)
    return mix((sums[ends] - sums[starts]) * back[starts])


def words(texts: pa.Array, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of ``texts`` (runs of the byte class ``inside``) and where each text's words start."""
    flat, bounds = flatten(texts)
    starts, ends = runs(inside[flat], bounds)
    return word_hashes(flat, starts, ends), np.searchsorted(starts, bounds)


def word_hashes(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``span_hashes`` of ascending words, a piece of the bytes at a time, so that one very long text needs little memory."""
    hashes, a = np.empty(len(starts), np.uint64), 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + PIECE_BYTES, "right")))
        hashes[a:b] = span_hashes(flat[starts[a] : ends[b - 1]], starts[a:b] - starts[a], ends[a:b] - starts[a])
        a = b
    return hashes


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of ``size``-word shingles as ascending hashes, and where each set starts.

    Words are what white space separates. A text with fewer words has its whole
    word sequence as its one shingle; a text without words has the empty set.
    """
    hashes, first = words(texts, ~SPACE)
    counts = np.diff(first)
    place = np.arange(len(hashes))
    end = np.repeat(first[1:], counts)
    heads = np.flatnonzero((place + size <= end) | (place == np.repeat(first[:-1], counts)))
    total = np.zeros(len(heads), np.uint64)
    for k in range(size):
        at = heads + k
        there = at < end[heads]
        total[there] += mix(hashes[at[there]] + np.uint64(k + 1))  # the place within the shingle counts
    total = mix(total)
    bounds = np.searchsorted(heads, first)
    for a, b in zip(bounds[:-1], bounds[1:]):
        total[a:b].sort()
    new = np.ones(len(total), dtype=bool)
    new[1:] = total[1:] != total[:-1]
    new[bounds[:-1][bounds[:-1] < len(total)]] = True
    return total[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def word_count(text: Column) -> Column:
    """Number of words in a text, as separated by white space; 0 for null."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counts = [np.zeros(0, np.int64)]
        for piece in pieces(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), "text"):
            flat, bounds = flatten(piece.column("text"))
            counts.append(np.diff(np.searchsorted(runs(~SPACE[flat], bounds)[0], bounds)))
        return pa.array(np.concatenate(counts))

    return count(text.cast("string"))
