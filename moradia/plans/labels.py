"""One spelling for each category label, so that reports find all of its rows."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moradia.operators.joins import broadcast_if_bounded
from moradia.rules import BAND_LABELS, PAYMENT_PAID, STATUS_CANCELLED, STATUS_COMPLETED, STATUS_CONTRACTED, STATUS_UNDER_REVIEW, STATUS_UNDER_WAY
from moradia.session import new_run_dir
from moradia.sources.tables import Portfolio, load_portfolio, read_table, write_table

# The category columns of each table, with the spellings that the reports test for.
LABEL_COLUMNS = {
    "municipios": {"uf": ()},
    "projetos": {
        "programa": (),
        "modalidade": BAND_LABELS,
        "tipologia": (),
        "situacao": (STATUS_COMPLETED, STATUS_UNDER_WAY, STATUS_CONTRACTED, STATUS_CANCELLED, STATUS_UNDER_REVIEW),
    },
    "pagamentos": {"etapa": (), "status_pagamento": (PAYMENT_PAID,)},
    "beneficiarios": {"sexo": ("F",)},
}

# Every lower-case Latin letter that is a plain letter with marks, and that plain letter.
_MARKED = [chr(c) for c in (*range(0xE0, 0x250), *range(0x1E00, 0x1F00)) if len(unicodedata.normalize("NFD", chr(c))) > 1]
_PLAIN = [unicodedata.normalize("NFD", c)[0] for c in _MARKED]


def label_key(text: Column) -> Column:
    """``text`` without case, accents, cedillas and white space at its ends: equal for spellings of one label."""
    bare = F.regexp_replace(F.translate(F.lower(text), "".join(_MARKED), "".join(_PLAIN)), r"\p{M}", "")
    return F.regexp_replace(bare, r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z", "")


def label_spellings(tables: dict[str, DataFrame]) -> DataFrame:
    """Each column's different texts (``tabela``, ``coluna``, ``original``) with their standard ``padrao`` and ``linhas``.

    The standard is the spelling that reports test for, else the label's most
    frequent one, and of equally frequent ones the first by code point.
    """
    spark = next(iter(tables.values())).sparkSession
    found = [
        df.select(F.lit(name).alias("tabela"), F.inline(F.array(*(F.struct(F.lit(c).alias("coluna"), F.col(c).alias("original")) for c in LABEL_COLUMNS[name]))))
        for name, df in tables.items()
    ]
    texts = found[0]
    for other in found[1:]:
        texts = texts.union(other)
    counted = texts.where("original IS NOT NULL").groupBy("tabela", "coluna", "original").agg(F.count(F.lit(1)).alias("linhas"))
    tested = spark.createDataFrame(
        [(table, column, label) for table, columns in LABEL_COLUMNS.items() for column, labels in columns.items() for label in labels],
        "tabela string, coluna string, testado string",
    ).withColumn("rotulo", label_key(F.col("testado")))
    keyed = counted.withColumn("rotulo", label_key(F.col("original")))
    label = ["tabela", "coluna", "rotulo"]
    frequent = keyed.groupBy(*label).agg(F.min(F.struct((-F.col("linhas")).alias("ordem"), "original")).alias("primeiro"))
    standard = frequent.join(F.broadcast(tested), label, "left").select(*label, F.coalesce("testado", "primeiro.original").alias("padrao"))
    return keyed.join(standard, label).select("tabela", "coluna", "original", "padrao", "linhas")


def with_standard_labels(df: DataFrame, table: str, spellings: DataFrame) -> DataFrame:
    """``df`` with ``padrao`` for ``original`` in its category columns; all else stays."""
    columns = df.columns
    for column in LABEL_COLUMNS[table]:
        changed = spellings.where((F.col("tabela") == table) & (F.col("coluna") == column) & (F.col("original") != F.col("padrao")))
        lookup = broadcast_if_bounded(changed.select(F.col("original").alias(column), "padrao"))
        df = df.join(lookup, column, "left").withColumn(column, F.coalesce("padrao", column)).select(*columns)
    return df


def standardize_labels(spark: SparkSession, raw: Portfolio, out_folder: str) -> DataFrame:
    """Write the four tables with standard labels to ``out_folder``; returns the spellings found, written there too."""
    tables = raw._asdict()
    write_table(label_spellings(tables), out_folder, "rotulos")
    spellings = read_table(spark, out_folder, "rotulos")
    for name, df in tables.items():
        write_table(with_standard_labels(df, name, spellings), out_folder, name)
    return spellings


def standardize_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """The tables of ``folder`` with standard labels in a fresh run folder; the spellings found."""
    return standardize_labels(spark, load_portfolio(spark, folder), new_run_dir(spark, "standardize_labels"))
