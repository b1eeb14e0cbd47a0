"""Spelling groups against a comparison of all pairs of made-up words."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from moradia.llm import spellings
from moradia.llm.spellings import group_spellings, letter_runs, lower_ascii


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(words, ratio=2):
    counts = {w: n for w, n in Counter(w for w in words if w is not None).items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= ratio * counts[w]:
            forms[w] = best
    rows = []
    for w in counts:
        root = w
        while root in forms:
            root = forms[root]
        rows.append((w, counts[w], len(near[w]), forms.get(w), counts.get(forms.get(w)), root))
    return sorted(rows)


@pytest.mark.parametrize("seed, block, task", [(1, 512, 200_000), (2, 4, 50), (3, 3, 200_000)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, seed, block, task):
    monkeypatch.setattr(spellings, "BLOCK_WORDS", block)
    monkeypatch.setattr(spellings, "TASK_WORDS", task)
    rng = random.Random(seed)
    distinct = {"".join(rng.choice("abé") for _ in range(rng.randint(4, 9))) for _ in range(250)} | {"x" * k for k in range(4, 12)}
    distinct |= {"long" * 300, "long" * 300 + "s", "\U0001f600bcdef", "zbcdef", "￿bcdef"}
    words = [w for w in sorted(distinct) for _ in range(rng.choice([1, 3, 3, 4, 6, 8, 14, 30, 70, 150]))] + [None, ""] * 4
    rng.shuffle(words)
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(3)
    found = group_spellings(df).select("word", "n", "n_near", "form", "form_n", "root")
    assert sorted(map(tuple, found.collect())) == plain(words)


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).collect() == []


def test_runs_of_letters(spark):
    df = spark.createDataFrame([("Ünter denā d'ÉTÉ x9Y",), ("",), (None,)], "text string")
    rows = [r[0] for r in df.select(letter_runs(F.col("text"))).collect()]
    assert rows == [["Ünter", "den", "d", "ÉTÉ", "x", "Y"], [], None]
    lowered = df.select(lower_ascii(F.lit("ÉTÉ")), lower_ascii(F.lit("AbZ")))
    assert tuple(lowered.first()) == ("ÉtÉ", "abz")
