"""Portfolio reports: state overview, overdue and underfunded projects,
beneficiary profile and paid payments by stage.

They read raw tables as they are (dates parsed where compared), join
projects to municipalities with an inner join, and keep SQL semantics: null
group keys form their own group and an all-null sum is null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moradia.functions.dates import to_date_column
from moradia.functions.ratios import percent_half_up, ratio_or_null
from moradia.operators.joins import with_municipality
from moradia.rules import (
    PAYMENT_PAID,
    STAGE_VIEW_NAME,
    STATUS_UNDER_WAY,
    UNDERFUNDED_EXCLUDED,
    UNDERFUNDED_PERCENT,
)
from moradia.sources.tables import Portfolio


def state_overview(projetos: DataFrame, municipios: DataFrame) -> DataFrame:
    """Per state: projects, planned and delivered units, percent delivered.

    Projects without a known municipality are left out; every status counts.
    The percent is rounded half away from zero to 2 places; rows come in
    descending percent order.
    """
    pairs = with_municipality(
        projetos.select("id_municipio", "id_projeto", "unidades_previstas", "unidades_entregues"),
        municipios,
        how="inner",
        columns=("uf",),
    )
    totals = pairs.groupBy("uf").agg(
        F.count("id_projeto").alias("total_projetos"),
        F.sum("unidades_previstas").alias("total_unidades_previstas"),
        F.sum("unidades_entregues").alias("total_unidades_entregues"),
    )
    percent = percent_half_up(
        F.col("total_unidades_entregues").cast("decimal(20,0)"),
        F.col("total_unidades_previstas").cast("decimal(20,0)"),
    )
    return totals.withColumn("total_porcentagem", percent).orderBy(
        F.desc_nulls_last("total_porcentagem"), F.asc_nulls_last("uf")
    )


def overdue_projects(projetos: DataFrame, municipios: DataFrame, as_of: dt.date) -> DataFrame:
    """Projects exactly ``Em execução`` whose planned date is before ``as_of``.

    ``dias_atraso`` is ``as_of`` minus the planned date in days. Projects with
    an unknown municipality are left out. Longest delay first.
    """
    due = to_date_column(projetos, "dt_conclusao_prevista")
    late = (
        projetos.where(F.col("situacao") == STATUS_UNDER_WAY)
        .select("id_municipio", "nome_projeto", due.alias("dt_conclusao_prevista"), "valor_total")
        .where(F.col("dt_conclusao_prevista") < F.lit(as_of))
    )
    return (
        with_municipality(late, municipios, how="inner", columns=("nome_municipio", "uf"))
        .select(
            "nome_projeto",
            "nome_municipio",
            "uf",
            "dt_conclusao_prevista",
            F.datediff(F.lit(as_of), F.col("dt_conclusao_prevista")).cast("bigint").alias("dias_atraso"),
            "valor_total",
        )
        .orderBy(F.desc("dias_atraso"), "nome_projeto")
    )


def underfunded_projects(projetos: DataFrame, municipios: DataFrame) -> DataFrame:
    """Projects not cancelled or under review that received under half their value.

    ``valor_percentual`` is the transferred share in percent rounded half away
    from zero to 2 places, and the rounded value must be below 50. Projects
    with a null status, a null value or a zero total are left out, as are
    projects with an unknown municipality. Highest share first.
    """
    pct = percent_half_up(F.col("valor_repassado"), F.col("valor_total"))
    candidates = (
        projetos.where(F.col("situacao").isNotNull() & ~F.col("situacao").isin(*UNDERFUNDED_EXCLUDED))
        .select(
            "id_municipio",
            "nome_projeto",
            "valor_total",
            "valor_repassado",
            (F.col("valor_total") - F.col("valor_repassado")).alias("valor_pendente"),
            pct.alias("valor_percentual"),
        )
        .where(F.col("valor_percentual") < UNDERFUNDED_PERCENT)
    )
    return (
        with_municipality(candidates, municipios, how="inner", columns=("nome_municipio", "uf"))
        .select(
            "nome_projeto",
            "nome_municipio",
            "uf",
            "valor_total",
            "valor_repassado",
            "valor_pendente",
            "valor_percentual",
        )
        .orderBy(F.desc("valor_percentual"), "nome_projeto")
    )


def beneficiaries_per_project(beneficiarios: DataFrame, measures: dict) -> DataFrame:
    """Aggregate beneficiaries per project before they meet the project table.

    Joining the per-project partial counts instead of every beneficiary row
    keeps the join at project size; the map-side partial aggregation also
    absorbs a project that holds a large share of all beneficiaries.
    """
    return (
        beneficiarios.where(F.col("id_projeto").isNotNull())
        .groupBy("id_projeto")
        .agg(*(expr.alias(name) for name, expr in measures.items()))
    )


def beneficiary_profile(beneficiarios: DataFrame, projetos: DataFrame) -> DataFrame:
    """Per programme: beneficiaries, percent women, percent in band-1 projects, mean income.

    Each beneficiary row pairs with every project row of its id (a repeated
    project row doubles its beneficiaries; unmatched rows are left out). Both
    percents divide by the number of pairs and are rounded to 2 places; the
    mean income is not rounded.
    """
    per_project = beneficiaries_per_project(
        beneficiarios,
        {
            "pairs": F.count(F.lit(1)),
            "ids": F.count("id_beneficiario"),
            "women": F.count_if(F.col("sexo") == "F"),
            "income_sum": F.sum("renda_mensal"),
            "income_n": F.count("renda_mensal"),
        },
    )
    projects = projetos.select("id_projeto", "programa", "modalidade").where(F.col("id_projeto").isNotNull())
    pairs = per_project.join(projects, on="id_projeto", how="inner")
    band_one = F.when(F.col("modalidade") == "Faixa 1", F.col("pairs")).otherwise(F.lit(0))
    totals = pairs.groupBy("programa").agg(
        F.sum("ids").alias("total_beneficiario"),
        F.sum("pairs").alias("n"),
        F.sum("women").alias("women"),
        F.sum(band_one).alias("band_one"),
        F.sum("income_sum").alias("income_sum"),
        F.sum("income_n").alias("income_n"),
    )
    n = F.col("n").cast("decimal(20,0)")
    return totals.select(
        "programa",
        F.col("total_beneficiario").cast("bigint").alias("total_beneficiario"),
        percent_half_up(F.col("women").cast("decimal(20,0)"), n).alias("percent_fem"),
        percent_half_up(F.col("band_one").cast("decimal(20,0)"), n).alias("percent_benf"),
        ratio_or_null("income_sum", "income_n").alias("renda_media"),
    )


def payments_by_stage(pagamentos: DataFrame) -> DataFrame:
    """Per stage: count, sum and mean amount of payments whose status is exactly ``Pago``."""
    return (
        pagamentos.where(F.col("status_pagamento") == PAYMENT_PAID)
        .groupBy("etapa")
        .agg(
            F.count(F.lit(1)).alias("total_pagamentos_pago"),
            F.sum("valor_pago").alias("soma_valores_pg"),
            F.count("valor_pago").alias("_n"),
        )
        .select(
            "etapa",
            "total_pagamentos_pago",
            "soma_valores_pg",
            ratio_or_null("soma_valores_pg", "_n").alias("ticket_med"),
        )
    )


# The paid-payments-by-stage view, in Spark SQL over a view named pagamentos.
STAGE_VIEW_SQL = """
SELECT etapa,
       COUNT(*) AS total_pagamentos_pago,
       SUM(valor_pago) AS soma_valores_pg,
       try_divide(CAST(SUM(valor_pago) AS DOUBLE), COUNT(valor_pago)) AS ticket_med
FROM {source}
WHERE status_pagamento = '{paid}'
GROUP BY etapa
"""


def publish_catalog(spark: SparkSession, raw: Portfolio, database: str) -> None:
    """Load the raw tables and the paid-payments-by-stage view into ``database`` of the SQL catalogue.

    Earlier tables and views of these names are replaced. Any session of the
    catalogue can query them, and the view follows its table. How long the
    catalogue lasts is the cluster's setting: with a Hive metastore it outlives
    the application, else it ends with it.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, df in raw._asdict().items():
        df.write.mode("overwrite").saveAsTable(f"{database}.{name}")
    select = STAGE_VIEW_SQL.format(source=f"{database}.pagamentos", paid=PAYMENT_PAID)
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{STAGE_VIEW_NAME} AS {select}")


def publish_stage_view(spark: SparkSession, source: str, view: str = STAGE_VIEW_NAME) -> DataFrame:
    """Register ``view`` (paid payments by stage) for SQL users of the session and return its rows.

    ``source`` names the payments in SQL: a table, a view or a path such as
    ``parquet.`/data/pagamentos.parquet```. Spark resolves it anew at every
    query, so files that are added or replaced change what the view returns.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS " + STAGE_VIEW_SQL.format(source=source, paid=PAYMENT_PAID))
    return spark.table(view)
