"""Benchmark passages against a plain search for every window."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from moradia.llm.decontamination import FmIndex, find_benchmark_passages, without_spans

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SCHEMA = "doc_id long, text string", "item_id long, text string"


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(documents, benchmark, window):
    """doc_id, words, hit words and items, by comparing each place of each text with each window."""
    windows = {}
    for item, text in benchmark:
        found = re.findall(WORD, lowered(text))
        for i in range(max(1, len(found) - window + 1) if found else 0):
            windows.setdefault(tuple(found[i : i + window]), set()).add("" if item is None else str(item))
    rows = []
    for doc, text in documents:
        found, hit, items = re.findall(WORD, lowered(text)), set(), set()
        for i in range(len(found)):
            for size in range(1, window + 1):
                if tuple(found[i : i + size]) in windows and i + size <= len(found):
                    hit |= set(range(i, i + size))
                    items |= windows[tuple(found[i : i + size])]
        rows.append((doc, len(found), len(hit), sorted(items)))
    return sorted(rows, key=repr)


def searched(spark, documents, benchmark, window, **options):
    found = find_benchmark_passages(
        spark.createDataFrame(documents, SCHEMA[0]).repartition(2), spark.createDataFrame(benchmark, SCHEMA[1]), window, **options
    )
    return sorted(((r.doc_id, r.n_words, r.n_hit, sorted(r.items)) for r in found.collect()), key=repr)


@pytest.mark.parametrize("seed, passes", [(1, {}), (2, {}), (3, {"benchmark_bytes": 300})])
def test_passages_equal_a_plain_search(spark, seed, passes):
    rng = random.Random(seed)
    # Made-up texts of few words, so that windows occur often and overlap.
    words = ["a", "B", "b", "éa", "7", "É", "x9"]

    def text(most):
        return "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(rng.randint(0, most)))

    benchmark = [(rng.choice([None, *range(20)]), rng.choice([None, "", "...", *(text(9) for _ in range(9))])) for _ in range(40)]
    documents = [(rng.choice([None, *range(99)]), rng.choice([None, "", " ?", text(300), *(text(60) for _ in range(9))])) for _ in range(150)]
    documents += documents[:20] + [(500, "a b " * 5000)]
    for window in (4, 7):
        long_items = [(i, t) for i, t in benchmark if len(re.findall(WORD, t or "")) >= 3]
        for items in (benchmark, long_items):
            assert searched(spark, documents, items, window, **passes) == plain(documents, items, window)


def test_spans_cut_the_passage_out_of_the_text(spark):
    documents = spark.createDataFrame([(1, "Éa: one TWO three, four! Rest", 5), (2, "one two", 6), (3, None, 7)], "doc_id long, text string, items long")
    benchmark = spark.createDataFrame([("q1", "one two three"), ("q2", "Two, three - four")], "item_id string, text string")
    found = find_benchmark_passages(documents, benchmark, window=3)
    cut = documents.drop("items").join(found, "doc_id").select("doc_id", "items", "spans", without_spans(F.col("text"), F.col("spans")).alias("rest"))
    rows = {r.doc_id: (sorted(r["items"]), [tuple(s) for s in r.spans], r.rest) for r in cut.collect()}
    assert rows == {1: (["q1", "q2"], [(4, 23)], "Éa: ! Rest"), 2: ([], [], "one two"), 3: ([], [], None)}


def test_nothing_to_search_or_to_find(spark):
    assert searched(spark, [], [(1, "a b")], 2) == []
    assert searched(spark, [(1, "a b")], [], 2) == [(1, 2, 0, [])]


def test_index_finds_every_place_of_a_phrase():
    text = np.random.default_rng(5).integers(0, 4, 3000)
    text[-1] = 0
    windows = np.array([[0, 1, 2], [3, 3, 3], [0, 0, 2], [1, 2, 1]])
    found, place = FmIndex(text, 3).search(windows)
    expected = {(k, i) for k, w in enumerate(windows) for i in range(3000) if list(text[i : i + (w > 0).sum()]) == [x for x in w if x]}
    assert set(zip(found.tolist(), place.tolist())) == expected and len(found) == len(expected)
