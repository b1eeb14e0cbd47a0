"""Unique keys and sound references for the reports, which assume both.

Repeated rows become one. Rows whose id stands for several different rows, and
rows that refer to nothing, are set aside with the reason.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moradia.operators.joins import broadcast_if_bounded, hot_keys, is_bounded, salted_left_join
from moradia.schemas import RAW_SCHEMAS
from moradia.session import new_run_dir
from moradia.sources.tables import Portfolio, load_portfolio, read_table, table_path

KEPT, CONFLICTING, ORPHAN = "mantida", "conflitante", "orfa"

# Up to so many keys with several rows are broadcast.
SENT_KEYS = 4_000_000

# Each table's key, and the column by which it refers to the one that holds it.
REFERENCES = {
    "projetos": ("id_projeto", "id_municipio"),
    "pagamentos": ("id_pagamento", "id_projeto"),
    "beneficiarios": ("id_beneficiario", "id_projeto"),
}


def unique_rows(df: DataFrame, key: str) -> DataFrame:
    """The different rows of ``df``, with ``copias`` (how often each occurs) and ``conflito``.

    ``conflito`` is true where other rows have the same ``key``; a null key is
    never in conflict.

    Only rows whose key occurs again can be in conflict. While such keys are
    few, all other rows are shuffled once only, to count them.
    """
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copias"))
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key)
    suspects = df.join(broadcast_if_bounded(repeated, SENT_KEYS), key, "left_semi").select(*df.columns).distinct()
    shared = suspects.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key, F.lit(True).alias("varias"))
    if is_bounded(shared, SENT_KEYS):
        joined = rows.join(F.broadcast(shared), key, "left")
    else:
        joined = salted_left_join(rows, shared, key, hot_keys(df, key))
    return joined.select(*df.columns, "copias", F.col("varias").isNotNull().alias("conflito"))


def with_reason(rows: DataFrame, reference: str, parents: DataFrame, source: DataFrame) -> DataFrame:
    """``rows`` of ``unique_rows`` with ``motivo``: kept, in conflict, or an orphan.

    ``parents`` has one column of unique ids, named ``reference``. They are
    broadcast while they are few; beyond that, references that are frequent in
    ``source``, the table that ``rows`` come from, are spread.
    """
    known = parents.where(F.col(reference).isNotNull()).withColumn("existe", F.lit(True))
    if is_bounded(known):
        found = rows.join(F.broadcast(known), reference, "left")
    else:
        found = salted_left_join(rows, known, reference, hot_keys(source, reference))
    orphan = F.col(reference).isNotNull() & F.col("existe").isNull()
    reason = F.when(F.col("conflito"), CONFLICTING).when(orphan, ORPHAN).otherwise(KEPT)
    return found.select(*rows.columns, reason.alias("motivo")).drop("conflito")


def enforce_keys(spark: SparkSession, raw: Portfolio, out_folder: str) -> DataFrame:
    """Write each table's different rows by ``motivo`` and count them: one row per table.

    ``<out_folder>/<table>.parquet`` is partitioned by ``motivo``, so the rows
    kept and those set aside are read apart without a scan of the others.
    Payments and beneficiaries refer to kept projects only.
    """
    parents = {"id_municipio": raw.municipios.select("id_municipio")}
    counts = []
    for name, (key, reference) in REFERENCES.items():
        table = getattr(raw, name)
        marked = with_reason(unique_rows(table, key), reference, parents[reference], table)
        seen = Observation(f"keys_{name}_{uuid.uuid4().hex}")
        measures = {
            "linhas": F.sum("copias"),
            "repetidas": F.sum(F.col("copias") - 1),
            **{reason: F.count_if(F.col("motivo") == reason) for reason in (CONFLICTING, ORPHAN, KEPT)},
        }
        observed = marked.observe(seen, *(measure.alias(label) for label, measure in measures.items()))
        observed.drop("copias").write.mode("overwrite").partitionBy("motivo").parquet(table_path(out_folder, name))
        counts.append((name, *(int(seen.get[label] or 0) for label in measures)))
        if name == "projetos":
            parents["id_projeto"] = kept_rows(spark, out_folder, name).select("id_projeto")
    return spark.createDataFrame(counts, "tabela string, linhas long, repetidas long, conflitantes long, orfas long, mantidas long")


def kept_rows(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The rows of table ``name`` that ``enforce_keys`` kept in ``folder``."""
    schema = T.StructType([*RAW_SCHEMAS[name].fields, T.StructField("motivo", T.StringType())])
    return read_table(spark, folder, name, schema).where(F.col("motivo") == KEPT).drop("motivo")


def enforce_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """The tables of ``folder`` with enforced keys in a fresh run folder; row counts per table."""
    return enforce_keys(spark, load_portfolio(spark, folder), new_run_dir(spark, "enforce_keys"))
