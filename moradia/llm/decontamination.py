"""Passages of benchmark items in training documents, by an FM-index of each shard.

A task reads its documents in shards of a few megabytes. It indexes the words
of a shard, searches every window of the benchmark backwards, word by word, and
looks up where the found windows stand. What a window covers is contaminated;
windows that overlap or touch make one span.

Words that no item has end a passage. Stretches between them that are shorter
than the shortest window cannot hold one and stay out of the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moradia.llm.text import LETTER_OR_DIGIT, flatten, pieces, runs, word_hashes, words

# Text of benchmark items that is sent to the executors at once; more items take further passes.
BENCHMARK_BYTES = 64_000_000
# One of so many positions of the index is stored; the others are found by steps back to one that is.
SAMPLED = 8

_SPAN = "array<struct<start: long, end: long>>"
_FOUND = f"n_words long, n_hit long, items array<string>, word_spans {_SPAN}, spans {_SPAN}"


class Phrases(NamedTuple):
    """Windows of benchmark items: word numbers right-aligned in rows (0 before short ones), and the items that have them."""

    vocabulary: np.ndarray
    windows: np.ndarray
    first: np.ndarray
    items: np.ndarray
    names: np.ndarray


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = 10, benchmark_bytes: int = BENCHMARK_BYTES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit``, ``items``, ``word_spans`` and ``spans``.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are not read. Words are runs of letters and digits
    (and of all characters beyond ASCII), whatever the case of A-Z. A word is
    hit if it lies in ``window`` consecutive words of an item, or in a whole
    item of fewer words. ``items`` are the ids of the items found, each once;
    ``word_spans`` and ``spans`` are the hit passages by words and by characters,
    ends excluded, for ``without_spans``.

    A null or empty text has no words. Items without words are never found;
    items that share an id are one item, and one without id is listed as ''.
    Repeated documents each get their row. Very long texts are searched whole,
    in a shard of their own. Without documents or items there is nothing to find.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // benchmark_bytes + 1
    found = documents.select("doc_id", F.col("text").cast("string"))
    known = f"doc_id {dict(found.dtypes)['doc_id']}"
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).toArrow()
        last = k == passes - 1
        found = found.mapInArrow(_search(phrases(part, window), last), f"{known}, {_FOUND}" if last else f"{known}, text string, {_FOUND}")
    return found


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the characters in ``spans``."""
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text).cast("long")))
    kept = F.zip_with(starts, ends, lambda a, b: F.substring(text, (a + 1).cast("int"), (b - a).cast("int")))
    return F.when(text.isNotNull(), F.array_join(kept, ""))


def phrases(items: pa.Table, window: int) -> Phrases:
    """The distinct windows of the items' words."""
    names, owner = np.unique(items.column("item_id").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
    hashes, bounds = words(items.column("text").combine_chunks(), LETTER_OR_DIGIT)
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    counts = np.diff(bounds)
    place, left = np.arange(len(hashes)), np.repeat(bounds[1:], counts) - np.arange(len(hashes))
    heads = np.flatnonzero((left >= window) | (place == np.repeat(bounds[:-1], counts)))
    length = np.minimum(left[heads], window)
    at = heads[:, None] + length[:, None] - window + np.arange(window)
    table = np.where(at >= heads[:, None], numbers[np.maximum(at, 0)] + 1, 0) if len(heads) else np.zeros((0, window), np.int64)
    windows, number = np.unique(table, axis=0, return_inverse=True)
    having = np.unique(np.stack([number.ravel(), np.repeat(owner, counts)[heads]], axis=1), axis=0)
    return Phrases(vocabulary, windows, np.searchsorted(having[:, 0], np.arange(len(windows) + 1)), having[:, 1], names)


class FmIndex:
    """An index of a text of word numbers, in which 0 ends each stretch (the last one too).

    Holds the word before each suffix, in the order of the suffixes, as a
    wavelet tree, and the place of some of the suffixes.
    """

    def __init__(self, text: np.ndarray, highest: int):
        order = suffix_order(text)
        self.before = text[order - 1]
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=highest + 1))])
        # The steps back from a suffix end at the start of its stretch at the latest.
        self.place = np.where((order % SAMPLED == 0) | (self.before == 0), order, -1)
        self.levels, symbols = [], self.before
        for bit in reversed(range(highest.bit_length())):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, len(text) - int(ones.sum()), np.concatenate([[0], np.cumsum(ones)])))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def extended(self, word: np.ndarray, *rows: np.ndarray) -> list[np.ndarray]:
        """For each suffix row, where suffixes that begin with ``word`` and go on like the row would stand."""
        rows = np.stack([np.zeros_like(word), *rows])
        for bit, zeros, ones in self.levels:
            after = ones[rows]
            rows = np.where(word >> bit & 1, zeros + after, rows - after)
        return list(self.smaller[word] + rows[1:] - rows[0])

    def search(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which windows occur, and where: one entry for each occurrence."""
        found = np.arange(len(windows))
        low, high = np.zeros(len(found), np.int64), np.full(len(found), len(self.before))
        for column in windows.T[::-1]:
            word = column[found]
            a, b = self.extended(word, low, high)
            low, high = np.where(word > 0, a, low), np.where(word > 0, b, high)
            left = low < high
            found, low, high = found[left], low[left], high[left]
        count = high - low
        row = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        return np.repeat(found, count), self.located(row)

    def located(self, row: np.ndarray) -> np.ndarray:
        """Where in the text the suffixes of these rows start."""
        place, steps = self.place[row], np.zeros(len(row), np.int64)
        while (open_ := np.flatnonzero(place < 0)).size:
            row[open_] = self.extended(self.before[row[open_]], row[open_])[0]
            steps[open_] += 1
            place[open_] = self.place[row[open_]]
        return place + steps


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by sorting on twice as many words each time; the ends (0) differ from each other."""
    end = text == 0
    rank, width = np.where(end, np.cumsum(end) - 1, text + end.sum()), 1
    while True:
        order = np.argsort(rank, kind="stable")
        new = np.concatenate([[False], rank[order[1:]] != rank[order[:-1]]])
        dense = np.empty(len(text), np.int64)
        dense[order] = np.cumsum(new)
        if new[1:].all():
            return order
        rank = dense * (len(text) + 1)
        rank[:-width] += dense[width:]
        width *= 2


def _search(sought: Phrases, last: bool):
    """For mapInArrow: what of the documents the windows cover, added to what earlier passes found."""
    lengths = (sought.windows > 0).sum(axis=1)
    shortest = int(lengths.min(initial=1 << 30))

    def mark(covered: np.ndarray, numbers: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts the windows that start, less those that end, at each word; returns documents and items found in them."""
        a, b = runs(numbers > 0, bounds)
        a, b = a[b - a >= shortest], b[b - a >= shortest]
        if not len(a):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        size = b - a + 1  # with the end
        stop = np.cumsum(size)
        at = np.arange(stop[-1]) + np.repeat(a - stop + size, size)
        text = numbers[np.minimum(at, len(numbers) - 1)]
        text[stop - 1] = 0
        window, place = FmIndex(text, len(sought.vocabulary)).search(sought.windows)
        start = at[place]
        np.add.at(covered, start, 1)
        np.add.at(covered, start + lengths[window], -1)
        pairs = np.unique(np.stack([np.searchsorted(bounds, start, "right") - 1, window], axis=1), axis=0)
        having = np.diff(sought.first)[pairs[:, 1]]
        entry = np.arange(having.sum()) + np.repeat(sought.first[pairs[:, 1]] - np.cumsum(having) + having, having)
        return np.repeat(pairs[:, 0], having), sought.items[entry]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            flat, ends = flatten(piece.column("text"))
            start, end = runs(LETTER_OR_DIGIT[flat], ends)
            bounds = np.searchsorted(start, ends)
            numbers = np.zeros(len(start), np.int64)
            if len(sought.vocabulary):
                hashes = word_hashes(flat, start, end)
                near = np.minimum(np.searchsorted(sought.vocabulary, hashes), len(sought.vocabulary) - 1)
                numbers = np.where(sought.vocabulary[near] == hashes, near + 1, 0)
            covered = np.zeros(len(start) + 1, np.int64)
            earlier = piece.schema.get_field_index("word_spans") >= 0
            if earlier:
                spans = piece.column("word_spans")
                owner = np.repeat(bounds[:-1], spans.value_lengths().to_numpy())
                np.add.at(covered, owner + spans.flatten().field("start").to_numpy(), 1)
                np.add.at(covered, owner + spans.flatten().field("end").to_numpy(), -1)
            documents, items = mark(covered, numbers, bounds)
            hit = np.cumsum(covered)[:-1] > 0
            first, after = runs(hit, bounds)
            owner = np.searchsorted(bounds, first, "right") - 1
            # Items by document, each once.
            pairs = np.unique(np.stack([documents, items], axis=1), axis=0)
            names = _lists(pairs[:, 0], pa.array(sought.names[pairs[:, 1]], pa.string()), len(piece))
            if earlier:
                names = pa.array([a + b for a, b in zip(piece.column("items").to_pylist(), names.to_pylist())], pa.list_(pa.string()))
            chars = characters(flat, np.concatenate([ends[owner], start[first], end[after - 1]])).reshape(3, -1)
            columns = {
                "doc_id": piece.column("doc_id"),
                "text": piece.column("text"),
                "n_words": pa.array(np.diff(bounds)),
                "n_hit": pa.array(np.diff(np.concatenate([[0], np.cumsum(hit)])[bounds])),
                "items": names,
                "word_spans": _lists(owner, _spans(first - bounds[owner], after - bounds[owner]), len(piece)),
                "spans": _lists(owner, _spans(chars[1] - chars[0], chars[2] - chars[0]), len(piece)),
            }
            if last:
                del columns["text"]
            yield pa.RecordBatch.from_pydict(columns)

    return search


def characters(flat: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """How many characters begin before each byte position."""
    places, back = np.unique(np.append(positions, 0), return_inverse=True)
    counts = [np.count_nonzero(flat[a:b] & 0xC0 != 0x80) for a, b in zip(places[:-1], places[1:])]
    return np.concatenate([[0], np.cumsum(np.array(counts, np.int64))])[back[:-1]]


def _spans(start: np.ndarray, end: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(start.astype(np.int64)), pa.array(end.astype(np.int64))], ["start", "end"])


def _lists(owners: np.ndarray, values: pa.Array, n: int) -> pa.Array:
    """``values`` as one list for each of ``n`` rows; ``owners`` ascends."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owners, np.arange(n + 1)).astype(np.int32)), values)
