"""The corpus operators with their usual parameters, on a folder of tables.

Each function takes a session and a folder that holds the tables as
``<name>.parquet``, and returns a DataFrame over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moradia.llm.decontamination import find_benchmark_passages
from moradia.llm.exact_copies import exact_duplicates
from moradia.llm.mixing import mix_sources
from moradia.llm.ngram_join import near_duplicate_components
from moradia.llm.packing import pack
from moradia.llm.personal_data import find_personal_data
from moradia.llm.quality import classify_quality
from moradia.llm.toxicity import classify_toxicity
from moradia.llm.vector_join import similar_vectors
from moradia.sources.tables import read_table


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text, and which one of each stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def ngram_join(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return near_duplicate_components(read_table(spark, folder, "documents"), words=4, percent=85)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return find_personal_data(read_table(spark, folder, "documents"))


def vector_join(spark: SparkSession, folder: str) -> DataFrame:
    """Components of embeddings of one label whose cosine is 0.93 or more."""
    return similar_vectors(read_table(spark, folder, "embeddings"), cosine=0.93)


def packing(spark: SparkSession, folder: str) -> DataFrame:
    """Padded batches of all documents."""
    return pack(read_table(spark, folder, "documents"))


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of the documents with evened-out sources, languages and topics."""
    return mix_sources(read_table(spark, folder, "documents"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside one fold of five."""
    return classify_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), folds=5, held_out=0)


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels outside one fold of three."""
    return classify_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), folds=3, held_out=1)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
