"""A lasting history of project versions, merged from one export after another."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moradia.functions.dates import to_date_column
from moradia.plans.keys import unique_rows
from moradia.sources.tables import path_exists

HISTORY_SCHEMA = "id_projeto long, situacao string, dt_conclusao_real date, valido_de date, valido_ate date"


def _latest(states: DataFrame) -> dt.date | None:
    return states.agg(F.max("exportado_em")).first()[0]


def _read(spark: SparkSession, path: str) -> DataFrame:
    schema = f"{HISTORY_SCHEMA}, exportado_em date"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history in ``folder`` after its latest export: current versions and those that exports up to then closed."""
    current, closed = (_read(spark, f"{folder.rstrip('/')}/{part}") for part in ("atuais", "encerradas"))
    latest = F.lit(_latest(current)).cast("date")
    return current.where(F.col("exportado_em") == latest).unionByName(closed.where(F.col("exportado_em") <= latest)).drop("exportado_em")


def merge_export(spark: SparkSession, folder: str, export: DataFrame, exported_on: dt.date) -> DataFrame:
    """Merge one export of the projects into the history in ``folder``; returns the history.

    A project's version ends when an export shows another ``situacao`` or
    ``dt_conclusao_real``; a project that an export lacks keeps its version.
    Repeated rows count once. Rows without id, or whose id has several
    different rows, are set aside in ``<folder>/rejeitadas``.

    Exports are merged in the order of their dates; one older than the latest is
    refused with a ``ValueError``. Each merge writes the versions that it closes
    once and the current ones anew, both from the current ones before that date,
    so merging the latest export again, also after a stop, gives the same history.
    """
    out, state = folder.rstrip("/"), f"exportado_em={exported_on.isoformat()}"
    states = _read(spark, f"{out}/atuais")
    latest = _latest(states)
    if latest and exported_on < latest:
        raise ValueError(f"the history already holds the export of {latest}, which is later than {exported_on}")
    before = states.where(F.col("exportado_em") < F.lit(exported_on))
    before = before.where(F.col("exportado_em") == F.lit(_latest(before)).cast("date"))

    rows = unique_rows(export, "id_projeto")
    rejected = F.col("id_projeto").isNull() | F.col("conflito")
    rows.where(rejected).drop("conflito").write.mode("overwrite").parquet(f"{out}/rejeitadas/{state}")

    old, new, today = F.col("old"), F.col("new"), F.lit(exported_on)
    known = before.select("id_projeto", F.struct("situacao", "dt_conclusao_real", "valido_de").alias("old"))
    shown = rows.where(~rejected).select("id_projeto", F.struct("situacao", to_date_column(export, "dt_conclusao_real").alias("dt_conclusao_real")).alias("new"))
    same = old["situacao"].eqNullSafe(new["situacao"]) & old["dt_conclusao_real"].eqNullSafe(new["dt_conclusao_real"])
    both = known.join(shown, "id_projeto", "full").withColumn("starts", new.isNotNull() & (old.isNull() | ~same))

    closed = both.where(F.col("starts") & old.isNotNull()).select("id_projeto", "old.*", today.alias("valido_ate"))
    closed.write.mode("overwrite").parquet(f"{out}/encerradas/{state}")
    started = F.struct(new["situacao"].alias("situacao"), new["dt_conclusao_real"].alias("dt_conclusao_real"), today.alias("valido_de"))
    current = both.select("id_projeto", F.when(F.col("starts"), started).otherwise(old).alias("version"))
    # Written last: an export counts as merged once its current versions are there.
    current.select("id_projeto", "version.*", F.lit(None).cast("date").alias("valido_ate")).write.mode("overwrite").parquet(f"{out}/atuais/{state}")
    return read_history(spark, out)
