"""Delivery indicators over cleaned projects and municipalities.

Indicator A: delivery efficiency per state. Indicator B: top municipalities by
contracted value, their share of the total, and the share per modality.
Indicator C: delivered units against the housing deficit. Indicator D: risk
class of active projects. The consolidated report stacks them.

Projects reach municipalities through a left join (orphans kept with null
attributes). Null group keys are left out and an all-null sum is 0. Grand
totals are scalar subqueries: one value computed once and shipped to every
task, never a cross join.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moradia.functions.dates import to_date_column
from moradia.functions.ratios import ratio_or_null, ratio_or_zero
from moradia.operators.joins import MUNICIPALITY_ATTRIBUTES, with_municipality
from moradia.rules import (
    CONCENTRATION_LABEL,
    SECTION_DEFICIT,
    SECTION_EFFICIENCY,
    SECTION_MODALITY,
    SECTION_RISK,
    SECTION_TOP_MUNICIPALITIES,
    STATUS_COMPLETED,
    STATUS_UNDER_WAY,
    TOP_K_DEFAULT,
    RiskRules,
)


REPORT_COLUMNS = (
    "uf",
    "total_projetos_concluidos",
    "total_projetos_execucao",
    "media_dias_execucao",
    "taxa_conclusao",
    "secao",
    "nome_municipio",
    "valor_total",
    "modalidade",
    "percentual",
    "unidades_entregues",
    "deficit_habitacional",
    "percentual_cobertura",
    "id_projeto",
    "nome_projeto",
    "programa",
    "situacao",
    "valor_repassado",
    "percentual_repasse",
    "dt_conclusao_prevista",
    "atrasado",
    "risco",
)


def enrich_projects(projetos: DataFrame, municipios: DataFrame) -> DataFrame:
    """Cleaned projects with their municipality's attributes; orphans kept."""
    return with_municipality(projetos, municipios, how="left", columns=MUNICIPALITY_ATTRIBUTES)


def _money_sum(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(Decimal("0.00"))).cast("decimal(28,2)")


def delivery_efficiency(projetos: DataFrame, municipios: DataFrame, ordered: bool = True) -> DataFrame:
    """Indicator A, per state: completed and under-way counts, mean days, completion rate.

    Statuses compare exactly. The mean is over completed projects with both
    dates; the rate is completed / (completed + under way) x 100, null when
    both are 0. Projects without a state are left out. Rows in state order
    unless ``ordered`` is false (when the rows feed another table).
    """
    days = F.datediff(to_date_column(projetos, "dt_conclusao_real"), to_date_column(projetos, "dt_inicio"))
    rows = projetos.select("id_municipio", "situacao", days.alias("dias"))
    enriched = with_municipality(rows, municipios, how="inner", columns=("uf",)).where(F.col("uf").isNotNull())
    done = F.col("situacao") == STATUS_COMPLETED
    totals = enriched.groupBy("uf").agg(
        F.count_if(done).alias("total_projetos_concluidos"),
        F.count_if(F.col("situacao") == STATUS_UNDER_WAY).alias("total_projetos_execucao"),
        F.avg(F.when(done, F.col("dias"))).alias("media_dias_execucao"),
    )
    finished_or_running = F.col("total_projetos_concluidos") + F.col("total_projetos_execucao")
    result = totals.withColumn("taxa_conclusao", ratio_or_null("total_projetos_concluidos", finished_or_running, 100.0))
    return result.orderBy("uf") if ordered else result


def top_municipalities(projetos: DataFrame, municipios: DataFrame, k: int = TOP_K_DEFAULT) -> DataFrame:
    """Indicator B: the ``k`` (name, state) pairs with the largest contracted value.

    All statuses count. Ties at the boundary go to the smaller (name, state)
    pair; Spark plans the ordered limit as a per-task top-k merged once.
    """
    rows = projetos.select("id_municipio", "valor_total")
    enriched = with_municipality(rows, municipios, how="inner", columns=("nome_municipio", "uf")).where(
        F.col("nome_municipio").isNotNull() & F.col("uf").isNotNull()
    )
    totals = enriched.groupBy("nome_municipio", "uf").agg(_money_sum("valor_total").alias("valor_total"))
    return totals.orderBy(F.desc("valor_total"), "nome_municipio", "uf").limit(k)


def grand_total(projetos: DataFrame) -> Column:
    """Sum of every non-null contracted value, as a scalar subquery (null if none)."""
    return projetos.agg(F.sum("valor_total")).scalar()


def investment_concentration(projetos: DataFrame, municipios: DataFrame, k: int = TOP_K_DEFAULT) -> DataFrame:
    """Indicator B: the top-``k`` municipalities' percent of all contracted value.

    The denominator covers every project row, orphans included; 0 when it is 0
    or when there is no value.
    """
    top = top_municipalities(projetos, municipios, k)
    total = grand_total(projetos)
    return top.agg(F.sum("valor_total").alias("top")).select(
        F.lit(CONCENTRATION_LABEL).alias("descricao"),
        ratio_or_zero(F.col("top"), total, 100.0).alias("valor"),
    )


def modality_share(projetos: DataFrame, ordered: bool = True) -> DataFrame:
    """Indicator B, per modality: contracted value and percent of the grand total.

    Null-modality rows count in the denominator only; percent is 0 when the
    grand total is 0. A left join with unique municipality ids never changes
    project rows, so the municipalities are not needed here.
    """
    total = grand_total(projetos)
    shares = (
        projetos.where(F.col("modalidade").isNotNull())
        .groupBy("modalidade")
        .agg(_money_sum("valor_total").alias("valor_total"))
    )
    result = shares.withColumn("percentual", ratio_or_zero(F.col("valor_total"), total, 100.0))
    return result.orderBy("modalidade") if ordered else result


def deficit_coverage(projetos: DataFrame, municipios: DataFrame, ordered: bool = True) -> DataFrame:
    """Indicator C, per state of the municipalities: delivered units against deficit.

    The deficit is summed over municipalities before any join, so each counts
    once however many projects it has. Deliveries cover all statuses and
    default to 0; coverage is null when the deficit is 0.
    """
    deficits = (
        municipios.where(F.col("uf").isNotNull())
        .groupBy("uf")
        .agg(F.coalesce(F.sum("deficit_habitacional"), F.lit(0)).cast("bigint").alias("deficit_habitacional"))
    )
    delivered = (
        with_municipality(projetos.select("id_municipio", "unidades_entregues"), municipios, how="inner", columns=("uf",))
        .where(F.col("uf").isNotNull())
        .groupBy("uf")
        .agg(F.sum("unidades_entregues").alias("unidades_entregues"))
    )
    joined = deficits.join(delivered, on="uf", how="left")
    units = F.coalesce(F.col("unidades_entregues"), F.lit(0)).cast("bigint")
    result = joined.select(
        "uf",
        units.alias("unidades_entregues"),
        "deficit_habitacional",
        ratio_or_null(units, F.col("deficit_habitacional"), 100.0).alias("percentual_cobertura"),
    )
    return result.orderBy("uf") if ordered else result


def is_late(due: Column, as_of: Column) -> Column:
    """Planned date present and strictly before ``as_of``; never null."""
    return F.coalesce(due < as_of, F.lit(False))


def transfer_signals(total: Column, transfer: Column, rules: RiskRules) -> tuple[Column, Column]:
    """The date-independent risk signals ``(low, large)`` of a project.

    low: total null or 0, or the transfer under ``low_transfer_share`` of the
    total (exact decimal comparison; a null transfer with a positive total is
    not low). large: total at least ``large_value``. Never null.
    """
    share = F.try_divide(transfer, total)
    low = (total.isNull() | (total == 0)) | F.coalesce(share < F.lit(rules.low_transfer_share), F.lit(False))
    large = F.coalesce(total >= F.lit(rules.large_value), F.lit(False))
    return low, large


def risk_class(late: Column, low: Column, large: Column, rules: RiskRules) -> Column:
    """High when late and (low or large); medium when any one holds; low otherwise."""
    high_label, medium_label, low_label = rules.labels
    return (
        F.when(late & (low | large), F.lit(high_label))
        .when(late | low | large, F.lit(medium_label))
        .otherwise(F.lit(low_label))
    )


def risk_columns(due: Column, total: Column, transfer: Column, as_of: Column, rules: RiskRules) -> dict:
    """``percentual_repasse``, ``atrasado`` and ``risco`` of a project."""
    late = is_late(due, as_of)
    low, large = transfer_signals(total, transfer, rules)
    return {
        "percentual_repasse": ratio_or_null(transfer, total, 100.0),
        "atrasado": late,
        "risco": risk_class(late, low, large, rules),
    }


RISK_COLUMNS = (
    "id_projeto",
    "nome_projeto",
    "nome_municipio",
    "uf",
    "programa",
    "modalidade",
    "situacao",
    "valor_total",
    "valor_repassado",
    "percentual_repasse",
    "dt_conclusao_prevista",
    "atrasado",
    "risco",
)


def project_risk(
    projetos: DataFrame,
    municipios: DataFrame,
    as_of: dt.date,
    rules: RiskRules = RiskRules(),
    extra_columns: tuple = (),
) -> DataFrame:
    """Indicator D: risk class of every project exactly ``Em execução`` or ``Contratado``.

    ``projetos`` are cleaned (transfers capped). Orphans are kept with null
    municipality columns; repeated rows are kept.
    """
    active = projetos.where(F.col("situacao").isin(*rules.active_statuses)).select(
        "id_projeto",
        "id_municipio",
        "nome_projeto",
        "programa",
        "modalidade",
        "situacao",
        "valor_total",
        "valor_repassado",
        to_date_column(projetos, "dt_conclusao_prevista").alias("dt_conclusao_prevista"),
    )
    enriched = with_municipality(active, municipios, how="left", columns=("nome_municipio", "uf"))
    cols = risk_columns(
        F.col("dt_conclusao_prevista"), F.col("valor_total"), F.col("valor_repassado"), F.lit(as_of), rules
    )
    return enriched.withColumns(cols).select(*RISK_COLUMNS, *extra_columns)


def consolidated_report(
    efficiency: DataFrame,
    top: DataFrame,
    modality: DataFrame,
    deficit: DataFrame,
    risk: DataFrame,
) -> DataFrame:
    """Stack five indicator tables into one sparse table tagged by ``secao``.

    A column a section lacks is null on its rows; columns come in first-seen
    order with ``secao`` sixth. The investment-concentration row is not part
    of it.
    """
    parts = [
        (efficiency, SECTION_EFFICIENCY),
        (top, SECTION_TOP_MUNICIPALITIES),
        (modality, SECTION_MODALITY),
        (deficit, SECTION_DEFICIT),
        (risk, SECTION_RISK),
    ]
    stacked = None
    for df, section in parts:
        tagged = df.withColumn("secao", F.lit(section))
        stacked = tagged if stacked is None else stacked.unionByName(tagged, allowMissingColumns=True)
    return stacked.select(*REPORT_COLUMNS)


def build_report(projetos: DataFrame, municipios: DataFrame, as_of: dt.date, k: int = TOP_K_DEFAULT) -> DataFrame:
    """The consolidated report computed from cleaned projects and municipalities."""
    return consolidated_report(
        delivery_efficiency(projetos, municipios, ordered=False),
        top_municipalities(projetos, municipios, k),
        modality_share(projetos, ordered=False),
        deficit_coverage(projetos, municipios, ordered=False),
        project_risk(projetos, municipios, as_of),
    )
