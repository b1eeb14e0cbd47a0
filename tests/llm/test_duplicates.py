"""Duplicate searches against brute force, on texts and vectors made up for the tests."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from moradia.llm import ngram_join, vector_join
from moradia.llm.components import connected_components
from moradia.llm.exact_copies import exact_duplicates
from moradia.llm.ngram_join import near_duplicate_components
from moradia.llm.vector_join import similar_vectors


def components(ids, links):
    """Smallest reachable id of each id."""
    found = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def edited_texts():
    """Groups of copies with a few words changed, with a passage that all share, and odd texts."""
    rng = random.Random(4)
    passage = [f"common{i}" for i in range(40)]
    texts = [None, "", " \n\t", "one two", "One  two", "one two three", "é è ç", "x " * 3000]
    for length in (6, 25, 60, 130, 400):
        for group in range(4):
            base = [f"w{rng.randrange(10**6)}" for _ in range(length)] + passage * (group % 2)
            for _ in range(5):
                words = list(base)
                for _ in range(rng.choice((0, 0, 1, 1, 2, 4, 8))):
                    words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
                texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
@pytest.mark.parametrize("block", [1000, 3])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", block)
    texts = edited_texts()
    sets = [shingles(t, size) for t in texts]
    links = [
        (a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    expected = components(range(len(texts)), links)
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, component long")
    found = near_duplicate_components(documents, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), expected[i]) for i in expected}
    assert any(i != c for i, c in expected.items())


def test_shared_passages_make_no_large_neighbourhoods(spark, monkeypatch):
    """Made-up texts that quote the same passage, every tenth with a near copy."""
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", 20)
    compared, similar_links = [], ngram_join.similar_links

    def counted(texts, members, *args):
        compared.append(members.groupBy("component").count().agg({"count": "max"}).first()[0])
        return similar_links(texts, members, *args)

    monkeypatch.setattr(ngram_join, "similar_links", counted)
    rng = random.Random(6)
    texts = [" ".join([f"w{rng.randrange(10**6)}" for _ in range(150)] + [f"common{i}" for i in range(40)]) for _ in range(200)]
    texts += [f"new {text}" for text in texts[::10]]
    found = near_duplicate_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i if i < 200 else 10 * (i - 200) for i in range(220)}
    assert compared[0] < 20


def test_copies_become_neighbours_of_the_smallest():
    """Made-up copies in one piece: a star, not a chain that takes a round for each doubling of its length."""
    ids = [7, 3, 9, 5, 8]
    piece = pa.RecordBatch.from_arrays([pa.array(ids), pa.array(["one two three four five six"] * 5)], names=["doc_id", "text"])
    (sets,) = ngram_join._set_reader(5, 80)(iter([piece]))
    assert dict(zip(ids, sets.column("neighbours").to_pylist())) == {7: [3], 3: [], 9: [3], 5: [3], 8: [3]}


def test_near_duplicates_of_nothing(spark):
    assert near_duplicate_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (201, 200), (200, 201)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    nodes = {n for edge in edges for n in edge}
    assert {r.node: r.component for r in found} == components(nodes, edges)
    assert len(found) == len(nodes)


def test_exact_duplicates(spark):
    texts = {1: "a b", 2: "ab", 3: "a  b\r\n", 4: None, 5: "", 6: "\x0b", 7: "A b", 8: "a b", 9: "ab", 10: "é", 11: "é"}
    documents = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, hash string")
    found = {r.doc_id: tuple(r)[1:] for r in exact_duplicates(documents).collect()}
    digest = {i: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", t or "").encode()).hexdigest() for i, t in texts.items()}
    keep = {1: 3, 2: 3, 3: 3, 9: 3, 4: 6, 5: 6, 6: 6, 7: 7, 8: 8, 10: 10, 11: 11}
    sizes = {3: 4, 6: 3}
    assert found == {i: (keep[i], sizes.get(keep[i], 1), keep[i] == i, digest[i]) for i in texts}
    assert exact_duplicates(documents.limit(0)).collect() == []


def test_similar_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(scale=0.25, size=8)).tolist(), i % 2) for i in range(150)]
    rows += [(150 + i, rows[0][1], 0) for i in range(5)]  # exact copies
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0, 2.0]]
    rows += [(200 + i, v, 0) for i, v in enumerate(odd)] + [(300, rows[0][1], None)]
    links = []
    for (a, va, la), (b, vb, lb) in combinations([r for r in rows if r[0] < 200], 2):
        if la == lb and np.dot(va, vb) / np.linalg.norm(va) / np.linalg.norm(vb) >= 0.93:
            links.append((a, b))
    expected = components([r[0] for r in rows], links)
    counts = {i: sum(i in link for link in links) for i in expected}
    found = similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.93).collect()
    assert {r.vec_id: tuple(r)[1:] for r in found} == {i: (counts[i], c, c == i) for i, c in expected.items()}
    assert links


def test_distant_blocks_never_meet(spark, monkeypatch):
    """Made-up vectors around 60 centres, 50 each, in blocks of 25."""
    monkeypatch.setattr(vector_join, "BLOCK_VECTORS", 25)
    met, near_blocks = [], vector_join.near_blocks

    def counted(boxes, reach):
        pairs = near_blocks(boxes, reach)
        met.append((boxes.count(), pairs.count()))
        return pairs

    monkeypatch.setattr(vector_join, "near_blocks", counted)
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(60, 32)), 50, axis=0) + rng.normal(scale=0.1, size=(3000, 32))
    found = similar_vectors(spark.createDataFrame([(i, p.tolist(), 0) for i, p in enumerate(points)], "vec_id long, embedding array<double>, label int"), 0.93)
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    assert {r.vec_id: r.n_links for r in found.collect()} == dict(enumerate((unit @ unit.T >= 0.93).sum(axis=1) - 1))
    [(blocks, pairs)] = met
    assert pairs < 0.2 * blocks * (blocks + 1) / 2
