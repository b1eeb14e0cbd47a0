"""The corpus pipeline: from raw documents to padded training batches.

Each stage takes the documents that the one before it kept. A stage decides by
``doc_id``, so documents without one go at the first stage, and rows that repeat
a ``doc_id`` are one document from the exact duplicates on. ``run`` writes every
stage's result to the shared folder and reads it back, so a lost executor or a
failed stage never costs the stages before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moradia.llm.exact_copies import exact_duplicates
from moradia.llm.mixing import mix_sources
from moradia.llm.ngram_join import near_duplicate_components
from moradia.llm.packing import pack
from moradia.llm.quality import classify_quality
from moradia.session import new_run_dir
from moradia.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose lines are mostly good, by a model of the labelled ones."""
    scored = classify_quality(docs, read_table(spark, sf_dir, "labels"))
    return _kept(docs, scored.where("predicted = 1"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text, in one row."""
    return _kept(docs, exact_duplicates(docs).where("kept")).dropDuplicates(["doc_id"])


def unlike_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component that shares 80 % of its five-word shingles."""
    return _kept(docs, near_duplicate_components(docs, words=5, percent=80).where("doc_id = component_id"))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with evened-out sources, languages and topics."""
    return _kept(docs, mix_sources(docs).where("sampled"))


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The batch and the place in it of every document."""
    return pack(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("n-gram Jaccard join", unlike_documents),
    ("mixing sources", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the last one's result."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _kept(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    return docs.join(chosen.select("doc_id"), "doc_id", "left_semi").select(docs.columns)
