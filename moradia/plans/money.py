"""Jobs that follow the money: unusual payments, payments to audit, works to finish first."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moradia.operators.joins import broadcast_if_bounded, lookup_join
from moradia.operators.medians import by_group, medians
from moradia.operators.running import with_running_total
from moradia.rules import PAYMENT_PAID, RISK_LARGE_VALUE, STATUS_UNDER_WAY

# A payment this many times as far from the median as payments usually are is an outlier.
OUTLIER_DISTANCE = 5
# The first audited real, and the steps from there.
AUDIT_START = Decimal("5000000.00")
AUDIT_STEP = Decimal("10000000.00")
# One part in so many of the cost of all works under way is the budget of a state.
BUDGET_PART = 5


def _paid(pagamentos: DataFrame) -> DataFrame:
    return pagamentos.where((F.col("status_pagamento") == PAYMENT_PAID) & (F.col("valor_pago") > 0))


def payment_outliers(pagamentos: DataFrame, projetos: DataFrame) -> DataFrame:
    """Paid payments far above or below what is usual for their stage and size of project.

    Payments are compared with the median of those of the same ``etapa`` and
    ``grande`` (whether some row of the project has a large contract). Distances are
    ratios, so half and double the median are equally far; an outlier is over
    five times as far as the median payment. ``vezes`` is its amount by the median.
    Both medians are exact.
    """
    large = projetos.where(F.col("valor_total") >= RISK_LARGE_VALUE).select("id_projeto").distinct().withColumn("grande", F.lit(True))
    payments = lookup_join(_paid(pagamentos).select("id_pagamento", "id_projeto", "etapa", "valor_pago"), large, "id_projeto").fillna(False, ["grande"])
    group = ["etapa", "grande"]
    compared = by_group(payments, medians(payments, group, "valor_pago", "mediana"), group)
    compared = compared.withColumn("distancia", F.abs(F.log(F.col("valor_pago").cast("double")) - F.log("mediana")))
    usual = medians(compared, group, "distancia", "usual")
    return by_group(compared, usual, group).where(F.col("distancia") > OUTLIER_DISTANCE * F.col("usual")).select(
        "id_pagamento", "id_projeto", "etapa", "grande", "valor_pago", "mediana", (F.col("valor_pago").cast("double") / F.col("mediana")).alias("vezes")
    )


def audit_sample(pagamentos: DataFrame, start: Decimal = AUDIT_START, step: Decimal = AUDIT_STEP) -> DataFrame:
    """Paid payments under which a point lies when all are laid end to end, each as long as its amount.

    Points lie at ``start`` (at most ``step``) and every ``step`` from there, so a payment's
    chance follows its amount. Payments are laid by ``id_pagamento``, then by
    their other columns. ``acumulado`` is the length up to a payment's end and
    ``pontos`` the number of points on it.
    """
    columns = ["id_pagamento", "id_projeto", "etapa", "valor_pago", "dt_pagamento"]
    line = with_running_total(_paid(pagamentos).select(*columns), "valor_pago", [F.col(c).asc_nulls_first() for c in columns], "acumulado")

    def points(length: Column) -> Column:
        return F.call_function("div", length + F.lit(step - start), F.lit(step))

    drawn = points(F.col("acumulado")) - points(F.col("acumulado") - F.col("valor_pago"))
    return line.withColumn("pontos", drawn).where("pontos > 0")


def completion_budget(enriched: DataFrame) -> DataFrame:
    """Works under way to finish in each state, so that its budget yields the most missing dwellings.

    ``enriched`` has cleaned project rows with their municipality; identical rows
    count once. A state's budget is a fifth of what finishing all its works
    costs. Works with the lowest cost for each missing dwelling come first and
    get their whole cost; the first that the budget does not cover gets the rest.
    A single running total over all states, less that of the states before,
    tells what is spent, so a state with most of the works is still many tasks' work.
    """
    works = (
        enriched.where(F.col("situacao") == STATUS_UNDER_WAY)
        .distinct()
        .select(
            "uf",
            "id_projeto",
            (F.col("unidades_previstas") - F.col("unidades_entregues")).alias("unidades_faltantes"),
            (F.col("valor_total") - F.col("valor_repassado")).cast("decimal(18,2)").alias("custo"),
        )
        .where("unidades_faltantes > 0 AND custo > 0")
        .withColumn("preco", F.col("custo") / F.col("unidades_faltantes").cast("decimal(20,0)"))
    )
    order = [F.col(c).asc_nulls_first() for c in ("uf", "preco", "id_projeto", "custo")]
    spent = with_running_total(works, "custo", order, "acumulado")
    # One row per state.
    before = Window.orderBy(F.col("uf").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    states = works.groupBy("uf").agg(F.sum("custo").alias("total")).select(
        "uf",
        (F.call_function("div", F.col("total") * 100, F.lit(BUDGET_PART)).cast("decimal(26,0)") / 100).cast("decimal(28,2)").alias("orcamento"),
        F.coalesce(F.sum("total").over(before), F.lit(0)).cast("decimal(28,2)").alias("antes"),
    )
    left = F.col("orcamento") - (F.col("acumulado") - F.col("antes") - F.col("custo"))
    return (
        by_group(spent, broadcast_if_bounded(states), ["uf"])
        .withColumn("valor_destinado", F.least(F.col("custo"), left).cast("decimal(18,2)"))
        .where("valor_destinado > 0")
        .select("uf", "id_projeto", "unidades_faltantes", "custo", "valor_destinado", (F.col("valor_destinado") == F.col("custo")).alias("completo"))
    )
