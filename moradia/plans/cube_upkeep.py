"""Upkeep of the portfolio cube from the project rows that changed, without a recount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moradia.plans.summaries import CUBE_COLUMNS

SUMS = {"unidades_previstas": "bigint", "unidades_entregues": "bigint", "valor_total": "decimal(28,2)", "valor_repassado": "decimal(28,2)"}


def cube_changes(added: DataFrame, removed: DataFrame) -> DataFrame:
    """What project rows add to the totals by state, programme, modality and status, less what removed ones do.

    Both have cleaned project rows with their municipality. A changed project is
    its old row removed and its new one added; a first delivery removes nothing.
    Besides each sum, ``<column>_n`` counts the values in it, as a total without any is null.
    """
    rows = added.withColumn("_sign", F.lit(1)).unionByName(removed.withColumn("_sign", F.lit(-1)))
    return rows.groupBy(*CUBE_COLUMNS).agg(
        F.sum("_sign").alias("projetos"),
        *(F.sum(F.when(F.col("_sign") > 0, F.col(c)).otherwise(-F.col(c))).cast(t).alias(c) for c, t in SUMS.items()),
        *(F.sum(F.when(F.col(c).isNotNull(), F.col("_sign"))).alias(f"{c}_n") for c in SUMS),
    )


def store_changes(changes: DataFrame, folder: str, delivery: str) -> None:
    """Write the changes of one delivery to ``folder``; writing it again replaces it, so nothing counts twice."""
    changes.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/entrega={delivery}")


def current_cube(changes: DataFrame) -> DataFrame:
    """The cube of ``summaries.portfolio_cube`` after all stored ``changes``; combinations without projects left are gone."""
    parts = ["projetos", *SUMS, *(f"{c}_n" for c in SUMS)]
    finest = changes.groupBy(*CUBE_COLUMNS).agg(*(F.sum(c).alias(c) for c in parts)).where("projetos > 0")
    return finest.cube(*CUBE_COLUMNS).agg(
        F.grouping_id().cast("bigint").alias("nivel"),
        F.sum("projetos").alias("projetos"),
        *(F.when(F.sum(f"{c}_n") > 0, F.sum(c)).cast(t).alias(c) for c, t in SUMS.items()),
    )
