"""Every corpus operator on empty tables and on odd rows: nulls in any column, repeats, long texts, clashing names.

All rows are made up for the test; no personal data in them is real.
"""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from moradia.llm.exact_copies import exact_duplicates
from moradia.llm.mixing import mix_sources
from moradia.llm.ngram_join import near_duplicate_components
from moradia.llm.packing import pack
from moradia.llm.personal_data import find_personal_data
from moradia.llm.quality import classify_quality
from moradia.llm.quotes import link_quotes
from moradia.llm.revisits import resolve_revisits
from moradia.llm.toxicity import classify_toxicity
from moradia.llm.vector_join import similar_vectors

# The last columns have names that the operators use themselves.
CLASHES = "component long, n_tokens string, score string, hash string, label string, blocks string, digest string, held_out string"
DOCUMENTS = f"doc_id long, text string, lang string, source string, n_chars long, {CLASHES}"
TEXTS = [
    (1, "one two three four five six seven"),
    (1, "one two three four five six seven"),
    (2, "one two three four five six seven"),
    (3, None),
    (4, ""),
    (5, "word " * 300_000),
    (None, "one two three four five six seven"),
    (None, None),
]


def documents(spark):
    rows = [(i, text, None if i == 2 else "en", None, None, *([7] + ["x"] * 7)) for i, text in TEXTS]
    return spark.createDataFrame(rows, DOCUMENTS)


def labels(spark):
    rows = [(1, 1, None), (1, 1, 0), (2, None, 1), (3, 0, 0), (None, 1, 1), (5, 0, 1), (99, 1, 1)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


BY_DOCUMENT = {
    "exact copies": lambda docs, labels: exact_duplicates(docs),
    "n-gram join": lambda docs, labels: near_duplicate_components(docs),
    "personal data": lambda docs, labels: find_personal_data(docs),
    "packing": lambda docs, labels: pack(docs),
    "mixing": lambda docs, labels: mix_sources(docs),
    "toxicity": classify_toxicity,
    "quality": classify_quality,
}


@pytest.mark.parametrize("name", BY_DOCUMENT)
def test_every_odd_document_has_its_row(spark, name):
    found = BY_DOCUMENT[name](documents(spark), labels(spark)).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(i) for i, _ in TEXTS)


@pytest.mark.parametrize("name", BY_DOCUMENT)
def test_no_documents_give_no_rows(spark, name):
    assert BY_DOCUMENT[name](documents(spark).limit(0), labels(spark).limit(0)).collect() == []


def test_documents_without_id_link_with_nothing(spark):
    found = near_duplicate_components(documents(spark)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {
        (1, 3, 1), (2, 3, 1), (3, 0, 3), (4, 0, 4), (5, 1, 5), (None, 3, None), (None, 0, None),
    }


def test_scores_without_labels_are_even(spark):
    for classify in (classify_toxicity, classify_quality):
        found = classify(documents(spark).where("doc_id in (1, 2)"), labels(spark).limit(0)).collect()
        assert {r.score for r in found} == {0.5}


def test_odd_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int, component long, n_links string, first string"
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.1], 1), (3, [1.0, 0.0], None), (4, None, 1), (None, [1.0, 0.0], 1)]
    table = spark.createDataFrame([(*row, 5, "x", "y") for row in rows], schema)
    found = sorted({(r.vec_id or 0, r.component_id, r.kept) for r in similar_vectors(table).collect()})
    assert found == [(0, None, False), (1, 1, True), (2, 1, False), (3, 3, True), (4, 4, True)]
    assert similar_vectors(table).count() == len(rows)
    assert similar_vectors(table.limit(0)).collect() == []


def test_odd_messages(spark):
    schema = "message_id long, channel string, sent long, role string, text string, passages string, level string"
    rows = [(1, "c", 1, None, "hi"), (1, "c", 1, None, "hi"), (2, "c", 2, "u", "> hi\nyes"), (None, "c", 3, "u", "> hi"), (3, "c", None, "u", ">" * 5000)]
    table = spark.createDataFrame([(*row, "x", "y") for row in rows], schema)
    found = [(r.conversation_id, r.message_id, r.reply_to) for r in link_quotes(table).collect()]
    assert sorted(found, key=str) == sorted([(1, 1, None), (1, 1, None), (1, 2, 1), (None, None, None), (3, 3, None)], key=str)
    assert link_quotes(table.limit(0)).collect() == []


def test_odd_captures(spark):
    schema = "record_id long, url string, s long, kind string, headers map<string,string>, digest string, span string, response string"
    rows = [(1, "e.org", 5, "response", None, None), (1, "e.org", 5, "response", None, None), (2, "e.org", 9, "revisit", {"ETag": None}, "d"), (None, None, None, None, None, None)]
    table = spark.createDataFrame([(*row, "x", "y") for row in rows], schema).withColumn("captured_at", F.timestamp_seconds("s"))
    found = sorted(((r.record_id, r.response_id, r.status) for r in resolve_revisits(table).collect()), key=str)
    assert found == [(1, 1, "response"), (1, 1, "response"), (2, 1, "unchecked"), (None, None, "missing")]
    assert resolve_revisits(table.limit(0)).collect() == []


def test_repeated_rows_leave_one_document(spark, sf0001):
    kept = corpus_pipeline.distinct_documents(spark, documents(spark), sf0001)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 5]


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, sf0001, stage):
    assert stage(spark, documents(spark).limit(0), sf0001).collect() == []
