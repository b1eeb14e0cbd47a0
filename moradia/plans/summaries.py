"""Summaries built on the reports, indicators and cleaning rules.

Where a summary needs a large table joined to projects, the large side is
aggregated per project first, so the join and its shuffle are project-sized
and a project holding a large share of the rows is absorbed by the map-side
partial aggregation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moradia.functions.bands import declared_band, income_band
from moradia.functions.dates import to_date_column
from moradia.functions.masks import cpf_digits
from moradia.functions.ratios import ratio_or_null
from moradia.operators.joins import project_start_dates, with_municipality
from moradia.plans import indicators, reports
from moradia.rules import DATE_INVALID, PAYMENT_PAID, STAGE_ORDER, STATUS_COMPLETED, STATUS_UNDER_WAY, RiskRules


def risk_by_state(risk: DataFrame) -> DataFrame:
    """Per (state, risk class) of the project-risk rows: projects and contracted value."""
    return risk.groupBy("uf", "risco").agg(
        F.count(F.lit(1)).alias("projetos"),
        F.sum("valor_total").alias("valor_total"),
    )


def overdue_by_state(overdue: DataFrame) -> DataFrame:
    """Per state of the overdue-project rows: count, mean and max days late, value."""
    return overdue.groupBy("uf").agg(
        F.count(F.lit(1)).alias("projetos_atrasados"),
        F.avg("dias_atraso").alias("media_dias_atraso"),
        F.max("dias_atraso").cast("bigint").alias("max_dias_atraso"),
        F.sum("valor_total").alias("valor_total_atrasado"),
    )


def early_payments_by_project(pagamentos: DataFrame, projetos: DataFrame) -> DataFrame:
    """Per project with payments dated before its start: count, amount, first date.

    Payments are first reduced to one row per (project, payment date), which
    is all the comparison with a start date needs; the reduced rows then meet
    every project row of their id, so repeated payment or project rows still
    count each time.
    """
    paid_on = to_date_column(pagamentos, "dt_pagamento")
    per_day = (
        pagamentos.select("id_projeto", paid_on.alias("dt_pagamento"), "valor_pago")
        .where(F.col("id_projeto").isNotNull() & F.col("dt_pagamento").isNotNull())
        .groupBy("id_projeto", "dt_pagamento")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("valor_pago").alias("valor"))
    )
    starts = project_start_dates(projetos).where(F.col("dt_inicio").isNotNull())
    early = per_day.join(starts, on="id_projeto", how="inner").where(F.col("dt_pagamento") < F.col("dt_inicio"))
    return early.groupBy("id_projeto").agg(
        F.min("dt_inicio").alias("dt_inicio"),
        F.sum("n").cast("bigint").alias("pagamentos_antecipados"),
        F.sum("valor").cast("decimal(28,2)").alias("valor_antecipado"),
        F.min("dt_pagamento").alias("primeiro_pagamento"),
    )


def early_payment_count(clean_payments: DataFrame) -> DataFrame:
    """Number of cleaned payment rows labelled as early (one row)."""
    return clean_payments.agg(F.count_if(F.col("flag_data_invalida") == DATE_INVALID).alias("n"))


def payments_by_stage_status(pagamentos: DataFrame) -> DataFrame:
    """Per (stage, status) text pair over all payments: count, sum and mean amount."""
    return (
        pagamentos.groupBy("etapa", "status_pagamento")
        .agg(
            F.count(F.lit(1)).alias("pagamentos"),
            F.sum("valor_pago").alias("soma_valores"),
            F.count("valor_pago").alias("_n"),
        )
        .select(
            "etapa",
            "status_pagamento",
            "pagamentos",
            "soma_valores",
            ratio_or_null("soma_valores", "_n").alias("ticket_medio"),
        )
    )


def beneficiary_checks_by_programme(clean_beneficiaries: DataFrame, projetos: DataFrame) -> DataFrame:
    """Per programme: beneficiary rows, invalid tax ids and band mismatches.

    Each cleaned beneficiary row pairs with every project row of its id, as in
    the beneficiary profile.
    """
    per_project = reports.beneficiaries_per_project(
        clean_beneficiaries,
        {
            "n": F.count(F.lit(1)),
            "cpf": F.count_if(F.col("flag_cpf_invalido")),
            "band": F.count_if(F.col("flag_faixa_renda_inconsistente")),
        },
    )
    projects = projetos.select("id_projeto", "programa").where(F.col("id_projeto").isNotNull())
    return (
        per_project.join(projects, on="id_projeto", how="inner")
        .groupBy("programa")
        .agg(
            F.sum("n").cast("bigint").alias("beneficiarios"),
            F.sum("cpf").cast("bigint").alias("cpf_invalidos"),
            F.sum("band").cast("bigint").alias("faixas_inconsistentes"),
        )
    )


def band_mismatch_matrix(beneficiarios: DataFrame) -> DataFrame:
    """Count of beneficiary rows per (declared band, income band) pair, nulls included."""
    return (
        beneficiarios.select(
            declared_band("faixa_renda").alias("faixa_declarada"),
            income_band("renda_mensal").alias("faixa_calculada"),
        )
        .groupBy("faixa_declarada", "faixa_calculada")
        .agg(F.count(F.lit(1)).alias("beneficiarios"))
    )


def state_scorecard(projetos: DataFrame, municipios: DataFrame) -> DataFrame:
    """One row per state of the municipalities: overview, efficiency and coverage.

    The three parts are per-state aggregates (a few dozen rows each), so their
    joins are broadcast joins of tiny tables.
    """
    from moradia.operators.cleaning import clean_projects

    cleaned = clean_projects(projetos)
    coverage = indicators.deficit_coverage(cleaned, municipios, ordered=False)
    overview = reports.state_overview(projetos, municipios).select("uf", "total_projetos", "total_porcentagem")
    efficiency = indicators.delivery_efficiency(cleaned, municipios, ordered=False).select(
        "uf", "taxa_conclusao", "media_dias_execucao"
    )
    return (
        coverage.join(overview, on="uf", how="left")
        .join(efficiency, on="uf", how="left")
        .select(
            "uf",
            "total_projetos",
            "total_porcentagem",
            "taxa_conclusao",
            "media_dias_execucao",
            "unidades_entregues",
            "deficit_habitacional",
            "percentual_cobertura",
        )
    )


def risk_backfill(
    projetos: DataFrame,
    municipios: DataFrame,
    dates: Sequence[dt.date],
    rules: RiskRules = RiskRules(),
) -> DataFrame:
    """Project-risk classes recomputed for each reference date, counted per class.

    Only lateness depends on the date. Active projects are first reduced to
    counts per (planned date, low transfer, large value), a table bounded by
    the number of calendar days; only those rows are repeated once per
    reference date before the final count. The municipality join of the risk
    report keeps every project row, so it is not needed for counting.
    """
    if len(set(dates)) != len(dates):
        raise ValueError("reference dates must be distinct")
    active = projetos.where(F.col("situacao").isin(*rules.active_statuses))
    low, large = indicators.transfer_signals(F.col("valor_total"), F.col("valor_repassado"), rules)
    reduced = (
        active.select(
            to_date_column(active, "dt_conclusao_prevista").alias("due"),
            low.alias("low"),
            large.alias("large"),
        )
        .groupBy("due", "low", "large")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_date = reduced.withColumn("as_of", F.explode(F.array(*(F.lit(d) for d in dates))))
    late = indicators.is_late(F.col("due"), F.col("as_of"))
    risk = indicators.risk_class(late, F.col("low"), F.col("large"), rules)
    return (
        per_date.select("as_of", risk.alias("risco"), late.alias("late"), "n")
        .groupBy("as_of", "risco")
        .agg(
            F.sum("n").cast("bigint").alias("projetos"),
            F.sum(F.when(F.col("late"), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("atrasados"),
        )
    )


def transfer_reconciliation(pagamentos: DataFrame, projetos: DataFrame, keep: tuple = ()) -> DataFrame:
    """Per project row: paid payments against the transfer the project records.

    Payments with status exactly ``Pago`` are summed per project first (a
    project-sized table), then attached to every project row; rows without
    paid payments, and those without an id, show 0. ``diferenca`` is the recorded
    transfer minus the paid total (null when the transfer is null).
    """
    paid = (
        pagamentos.where((F.col("status_pagamento") == PAYMENT_PAID) & F.col("id_projeto").isNotNull())
        .groupBy("id_projeto")
        .agg(F.count(F.lit(1)).alias("pagamentos_pagos"), F.sum("valor_pago").alias("valor_pago_total"))
    )
    projects = projetos.select("id_projeto", "valor_total", "valor_repassado", *keep)
    joined = projects.join(paid, on="id_projeto", how="left")
    paid_total = F.coalesce(F.col("valor_pago_total"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")
    return joined.select(
        "id_projeto",
        "valor_total",
        "valor_repassado",
        F.coalesce(F.col("pagamentos_pagos"), F.lit(0)).cast("bigint").alias("pagamentos_pagos"),
        paid_total.alias("valor_pago_total"),
        (F.col("valor_repassado") - paid_total).alias("diferenca"),
        *keep,
    )


def monthly_paid_by_stage(pagamentos: DataFrame) -> DataFrame:
    """Per month of payment date and stage: count and amount of ``Pago`` payments.

    The month is the first day of the parsed payment date's month; payments
    without a valid date form the null month. Stage text is compared exactly.
    """
    month = F.trunc(to_date_column(pagamentos, "dt_pagamento"), "month")
    return (
        pagamentos.where(F.col("status_pagamento") == PAYMENT_PAID)
        .select(month.alias("mes"), "etapa", "valor_pago")
        .groupBy("mes", "etapa")
        .agg(F.count(F.lit(1)).alias("pagamentos"), F.sum("valor_pago").alias("valor_pago"))
    )


def beneficiaries_per_unit(beneficiarios: DataFrame, projetos: DataFrame) -> DataFrame:
    """Per project row: beneficiary rows housed against dwellings delivered.

    Beneficiaries are counted per project first; every project row
    gets its count (0 when none or when the row has no id). ``beneficiarios_por_unidade`` is null when
    no unit was delivered.
    """
    housed = reports.beneficiaries_per_project(beneficiarios, {"beneficiarios": F.count(F.lit(1))})
    projects = projetos.select("id_projeto", "unidades_previstas", "unidades_entregues")
    joined = projects.join(housed, on="id_projeto", how="left")
    count = F.coalesce(F.col("beneficiarios"), F.lit(0)).cast("bigint")
    return joined.select(
        "id_projeto",
        "unidades_previstas",
        "unidades_entregues",
        count.alias("beneficiarios"),
        ratio_or_null(count, F.col("unidades_entregues")).alias("beneficiarios_por_unidade"),
    )


def payment_delay_by_stage(pagamentos: DataFrame, projetos: DataFrame) -> DataFrame:
    """Per stage: days from the project's start to each paid payment.

    Counts ``Pago`` payments paired with every project row of their id where
    both dates are valid (as in the cleaned payments). Payments are first
    reduced to one row per (project, stage, payment date) with their count,
    so the join with the start dates is at most project-by-calendar sized.
    ``pagamentos_antes_inicio`` counts pairs paid before the start.
    """
    paid_on = to_date_column(pagamentos, "dt_pagamento")
    reduced = (
        pagamentos.where((F.col("status_pagamento") == PAYMENT_PAID) & F.col("id_projeto").isNotNull())
        .select("id_projeto", "etapa", paid_on.alias("dt_pagamento"))
        .where(F.col("dt_pagamento").isNotNull())
        .groupBy("id_projeto", "etapa", "dt_pagamento")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    starts = project_start_dates(projetos).where(F.col("dt_inicio").isNotNull())
    days = F.datediff(F.col("dt_pagamento"), F.col("dt_inicio"))
    pairs = reduced.join(starts, on="id_projeto", how="inner").select("etapa", "n", days.alias("dias"))
    totals = pairs.groupBy("etapa").agg(
        F.sum("n").alias("pagamentos"),
        F.sum(F.col("n") * F.col("dias")).alias("dias_total"),
        F.max("dias").cast("bigint").alias("max_dias"),
        F.sum(F.when(F.col("dias") < 0, F.col("n")).otherwise(F.lit(0))).alias("antes"),
    )
    return totals.select(
        "etapa",
        F.col("pagamentos").cast("bigint").alias("pagamentos"),
        ratio_or_null("dias_total", "pagamentos").alias("media_dias"),
        "max_dias",
        F.col("antes").cast("bigint").alias("pagamentos_antes_inicio"),
    )


def municipality_risk_exposure(risk: DataFrame, municipios: DataFrame) -> DataFrame:
    """Per municipality with active projects: contracted value by risk class and deficit.

    ``risk`` are project-risk rows; orphans (no municipality) are left out.
    Values are summed per municipality id first, then the municipality's name,
    state and housing deficit are attached from the fixed-size table.
    """
    high, medium, low = RiskRules().labels
    value = F.col("valor_total")
    per_id = (
        risk.where(F.col("id_municipio").isNotNull())
        .groupBy("id_municipio")
        .agg(
            F.count(F.lit(1)).alias("projetos_ativos"),
            F.sum(F.when(F.col("risco") == high, value)).alias("valor_alto"),
            F.sum(F.when(F.col("risco") == medium, value)).alias("valor_medio"),
            F.sum(F.when(F.col("risco") == low, value)).alias("valor_baixo"),
        )
    )
    zero = F.lit(0).cast("decimal(28,2)")
    return with_municipality(
        per_id, municipios, how="inner", columns=("nome_municipio", "uf", "deficit_habitacional")
    ).select(
        "id_municipio",
        "nome_municipio",
        "uf",
        "deficit_habitacional",
        "projetos_ativos",
        *(F.coalesce(F.col(c), zero).cast("decimal(28,2)").alias(c) for c in ("valor_alto", "valor_medio", "valor_baixo")),
    )


def stage_sequence_gaps(pagamentos: DataFrame, stages: Sequence[str] = STAGE_ORDER) -> DataFrame:
    """Per project: construction stages first paid before an earlier stage was.

    Paid payments (status exactly ``Pago``, valid date, stage text exactly one
    of ``stages``) are reduced to the first payment date per (project, stage),
    at most one row per stage. A stage is out of order when its first payment
    precedes the first payment of some earlier stage, found by comparing it
    with the latest first-payment date of the earlier stages (a window over
    those few rows, never pairs of payments).
    """
    rank = F.array_position(F.array(*(F.lit(stage) for stage in stages)), F.col("etapa"))
    paid_on = to_date_column(pagamentos, "dt_pagamento")
    firsts = (
        pagamentos.where((F.col("status_pagamento") == PAYMENT_PAID) & F.col("id_projeto").isNotNull())
        .select("id_projeto", "etapa", rank.alias("ordem"), paid_on.alias("dt_pagamento"))
        .where((F.col("ordem") > 0) & F.col("dt_pagamento").isNotNull())
        .groupBy("id_projeto", "etapa", "ordem")
        .agg(F.min("dt_pagamento").alias("primeiro"))
    )
    earlier = Window.partitionBy("id_projeto").orderBy("ordem").rowsBetween(Window.unboundedPreceding, -1)
    flagged = firsts.withColumn(
        "fora", F.coalesce(F.col("primeiro") < F.max("primeiro").over(earlier), F.lit(False))
    )
    return flagged.groupBy("id_projeto").agg(
        F.count(F.lit(1)).alias("etapas_pagas"),
        F.count_if("fora").alias("etapas_fora_de_ordem"),
        F.min_by(F.col("etapa"), F.when(F.col("fora"), F.col("ordem"))).alias("primeira_etapa_fora_de_ordem"),
    )


def transfer_gap_by_state(pagamentos: DataFrame, projetos: DataFrame, municipios: DataFrame) -> DataFrame:
    """Per state: recorded transfers against paid payments of its projects.

    Built on the per-project reconciliation (payments summed per project
    first), joined to the municipality's state; projects with a null or
    unknown municipality are left out and a null state is its own group.
    ``projetos_divergentes`` counts project rows whose recorded transfer is
    present and differs from their paid total.
    """
    recon = transfer_reconciliation(pagamentos, projetos, keep=("id_municipio",))
    placed = with_municipality(recon, municipios, how="inner", columns=("uf",))
    return placed.groupBy("uf").agg(
        F.count(F.lit(1)).alias("projetos"),
        F.sum("valor_repassado").cast("decimal(28,2)").alias("valor_repassado"),
        F.sum("valor_pago_total").cast("decimal(28,2)").alias("valor_pago_total"),
        F.count_if(F.col("diferenca") != 0).alias("projetos_divergentes"),
    )


def beneficiary_income_by_state(beneficiarios: DataFrame, projetos: DataFrame, municipios: DataFrame) -> DataFrame:
    """Per state and income band: beneficiaries, and those housed by a project targeting that band.

    The band is derived from income (null when income is null). Beneficiaries
    are counted per (project, band) first; each count then meets every
    project row of its id (a repeated project row doubles them) and the
    project's municipality, whose state groups the result (projects with an
    unknown municipality are left out; a null state is its own group).
    ``na_faixa_do_projeto`` counts those whose project's ``modalidade`` is
    exactly their band.
    """
    per_band = (
        beneficiarios.where(F.col("id_projeto").isNotNull())
        .select("id_projeto", income_band("renda_mensal").alias("faixa_renda"))
        .groupBy("id_projeto", "faixa_renda")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    projects = projetos.select("id_projeto", "id_municipio", "modalidade").where(F.col("id_projeto").isNotNull())
    paired = per_band.join(projects, on="id_projeto", how="inner")
    placed = with_municipality(paired, municipios, how="inner", columns=("uf",))
    matches = F.when(F.col("modalidade") == F.col("faixa_renda"), F.col("n")).otherwise(F.lit(0))
    return placed.groupBy("uf", "faixa_renda").agg(
        F.sum("n").cast("bigint").alias("beneficiarios"),
        F.sum(matches).cast("bigint").alias("na_faixa_do_projeto"),
    )


def delivery_lag_by_programme(projetos: DataFrame) -> DataFrame:
    """Per programme: how late completed projects finished against their plan.

    Over project rows whose status is exactly ``Concluído`` and whose planned
    and actual completion dates are both valid: count, mean and maximum of
    actual minus planned completion in days (negative when early), and how
    many finished on or before the planned date. Programme text is compared
    exactly; null is its own group.
    """
    planned = to_date_column(projetos, "dt_conclusao_prevista")
    actual = to_date_column(projetos, "dt_conclusao_real")
    lag = F.datediff(actual, planned)
    done = (
        projetos.where(F.col("situacao") == STATUS_COMPLETED)
        .select("programa", lag.alias("dias"))
        .where(F.col("dias").isNotNull())
    )
    return done.groupBy("programa").agg(
        F.count(F.lit(1)).alias("projetos"),
        F.avg("dias").alias("media_dias_atraso"),
        F.max("dias").cast("bigint").alias("max_dias_atraso"),
        F.count_if(F.col("dias") <= 0).alias("no_prazo"),
    )


def project_payment_curve(pagamentos: DataFrame, projetos: DataFrame) -> DataFrame:
    """Per project and month: paid amount, cumulative paid amount and its share of the contract.

    Paid payments (status exactly ``Pago``, valid date, project id present)
    are summed per (project, month of payment) first, so the running sum is a
    window over at most one row per month of a project, whatever its number
    of payments. Each month row then meets every project row of its id;
    ``percentual_acumulado`` is the cumulative amount x 100 / the contracted
    value, null for a null or zero value.
    """
    month = F.trunc(to_date_column(pagamentos, "dt_pagamento"), "month")
    monthly = (
        pagamentos.where((F.col("status_pagamento") == PAYMENT_PAID) & F.col("id_projeto").isNotNull())
        .select("id_projeto", month.alias("mes"), "valor_pago")
        .where(F.col("mes").isNotNull())
        .groupBy("id_projeto", "mes")
        .agg(F.sum("valor_pago").alias("pago_no_mes"))
    )
    so_far = Window.partitionBy("id_projeto").orderBy("mes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curve = monthly.withColumn("pago_acumulado", F.sum("pago_no_mes").over(so_far))
    projects = projetos.select("id_projeto", "valor_total").where(F.col("id_projeto").isNotNull())
    return curve.join(projects, on="id_projeto", how="inner").select(
        "id_projeto",
        "mes",
        "pago_no_mes",
        "pago_acumulado",
        "valor_total",
        ratio_or_null("pago_acumulado", "valor_total", 100.0).alias("percentual_acumulado"),
    )


def deficit_priority_ranking(projetos: DataFrame, municipios: DataFrame, rules: RiskRules = RiskRules()) -> DataFrame:
    """Per municipality with a state: housing deficit left after delivered and active units, ranked in its state.

    Projects are summed per municipality first (units delivered by any
    project row, units planned but not yet delivered by rows exactly
    ``Em execução`` or ``Contratado``), so the ranking window runs over the fixed-size
    municipality table. ``lacuna`` is deficit minus delivered minus planned
    active units (null when the deficit is null); ``posicao_na_uf`` ranks the
    municipalities of a state by ``lacuna``, largest first, nulls last, ties
    by municipality id.
    """
    active = F.col("situacao").isin(*rules.active_statuses)
    open_units = F.greatest(F.col("unidades_previstas") - F.coalesce("unidades_entregues", F.lit(0)), F.lit(0))
    per_city = (
        projetos.where(F.col("id_municipio").isNotNull())
        .groupBy("id_municipio")
        .agg(
            F.sum("unidades_entregues").alias("entregues"),
            F.sum(F.when(active, open_units)).alias("previstas"),
        )
    )
    cities = municipios.where(F.col("uf").isNotNull()).select("id_municipio", "nome_municipio", "uf", "deficit_habitacional")
    joined = cities.join(per_city, on="id_municipio", how="left")
    delivered = F.coalesce(F.col("entregues"), F.lit(0)).cast("bigint")
    planned = F.coalesce(F.col("previstas"), F.lit(0)).cast("bigint")
    ranked = joined.select(
        "id_municipio",
        "nome_municipio",
        "uf",
        "deficit_habitacional",
        delivered.alias("unidades_entregues"),
        planned.alias("unidades_previstas_ativas"),
        (F.col("deficit_habitacional") - delivered - planned).alias("lacuna"),
    )
    in_state = Window.partitionBy("uf").orderBy(F.desc_nulls_last("lacuna"), F.asc("id_municipio"))
    return ranked.withColumn("posicao_na_uf", F.row_number().over(in_state).cast("bigint"))


def programme_cost_per_unit(projetos: DataFrame) -> DataFrame:
    """Per (programme, dwelling type): contracted value per planned and per delivered unit.

    Sums over every project row (repeats counted) of the exact text pair, a
    null being its own value; a cost is null when its unit count is 0 or null.
    """
    totals = projetos.groupBy("programa", "tipologia").agg(
        F.count(F.lit(1)).alias("projetos"),
        F.sum("valor_total").cast("decimal(28,2)").alias("valor_total"),
        F.sum("unidades_previstas").alias("unidades_previstas"),
        F.sum("unidades_entregues").alias("unidades_entregues"),
    )
    return totals.select(
        "programa",
        "tipologia",
        "projetos",
        "valor_total",
        "unidades_previstas",
        "unidades_entregues",
        ratio_or_null("valor_total", "unidades_previstas").alias("valor_por_unidade_prevista"),
        ratio_or_null("valor_total", "unidades_entregues").alias("valor_por_unidade_entregue"),
    )


def cpf_reuse(*registers: DataFrame) -> DataFrame:
    """Tax ids under which different projects housed someone: one row per tax id and project.

    ``registers`` are tables of housed people with ``cpf`` and ``id_projeto``,
    taken together. Spellings of a tax id are compared by their digits. Rows
    are counted per tax id and project first, so repeats never meet in a join.
    """
    housed = registers[0].select("cpf", "id_projeto")
    for register in registers[1:]:
        housed = housed.unionByName(register.select("cpf", "id_projeto"))
    pairs = (
        housed.select(cpf_digits(F.col("cpf")).alias("cpf"), "id_projeto")
        .where(F.col("cpf").isNotNull() & F.col("id_projeto").isNotNull())
        .groupBy("cpf", "id_projeto")
        .agg(F.count(F.lit(1)).alias("registros"))
    )
    reused = pairs.groupBy("cpf").agg(F.count(F.lit(1)).alias("projetos")).where(F.col("projetos") > 1)
    return pairs.join(reused, "cpf").select("cpf", "id_projeto", "projetos", "registros")


def paid_not_built(enriched: DataFrame) -> DataFrame:
    """Projects under way whose share of money received exceeds their share of dwellings delivered.

    ``enriched`` has cleaned project rows with their municipality.
    ``valor_descoberto`` is the money received beyond the contracted value of
    the delivered dwellings, in exact cents; only rows where it is above zero
    are returned. Rows without a plan, a contract or one of the figures have
    no shares to compare and are left out.
    """
    total, paid = F.col("valor_total"), F.col("valor_repassado")
    planned, delivered = F.col("unidades_previstas"), F.col("unidades_entregues")
    # Exact cents, half up: floor(x / planned + 1/2) with whole numbers only.
    cents = ((paid * planned - total * delivered) * 100).cast("decimal(38,0)")
    uncovered = F.call_function("div", cents * 2 + planned, (planned * 2).cast("decimal(20,0)"))
    return (
        enriched.where((F.col("situacao") == STATUS_UNDER_WAY) & (total > 0) & (planned > 0) & delivered.isNotNull() & paid.isNotNull())
        .withColumn("valor_descoberto", (uncovered.cast("decimal(20,0)") / 100).cast("decimal(18,2)"))
        .where(F.col("valor_descoberto") > 0)
        .select(
            "id_projeto",
            "nome_projeto",
            "nome_municipio",
            "uf",
            "valor_total",
            "valor_repassado",
            (paid.cast("double") * 100 / total.cast("double")).alias("percentual_repasse"),
            (delivered.cast("double") * 100 / planned).alias("percentual_entregue"),
            "valor_descoberto",
        )
    )


def work_durations(projetos: DataFrame, as_of: dt.date) -> DataFrame:
    """Works with ``dias``, the days from their start to their end or (those under way) to ``as_of``, and ``done``.

    Rows without the dates they need, or of negative length, are left out.
    """
    done = F.col("situacao") == STATUS_COMPLETED
    end = F.when(done, to_date_column(projetos, "dt_conclusao_real")).when(F.col("situacao") == STATUS_UNDER_WAY, F.lit(as_of))
    days = F.datediff(end, to_date_column(projetos, "dt_inicio")).cast("bigint")
    return projetos.withColumns({"dias": days, "done": done}).where(F.col("dias") >= 0)


def completion_curve(projetos: DataFrame, as_of: dt.date) -> DataFrame:
    """Per programme and duration: the share of works finished within so many days (Kaplan-Meier estimate).

    Works under way count as unfinished after the days from their start to
    ``as_of``, so slow works still open do not flatter the curve. Works are
    counted per programme and day first; the running figures then see one row
    per day. Rows without the dates they need, or of negative length, are
    left out.
    """
    per_day = work_durations(projetos, as_of).groupBy("programa", "dias").agg(F.count(F.lit(1)).alias("n"), F.count_if("done").alias("concluidas"))
    onwards = Window.partitionBy("programa").orderBy(F.desc("dias"))
    so_far = Window.partitionBy("programa").orderBy("dias")
    # The product is a sum of logarithms; once all works at risk finish, it stays 0.
    left = 1 - F.col("concluidas") / F.col("em_risco")
    unfinished = F.when(F.min(left).over(so_far) == 0, 0.0).otherwise(F.exp(F.sum(F.log(F.when(left > 0, left))).over(so_far)))
    return (
        per_day.withColumn("em_risco", F.sum("n").over(onwards))
        .where(F.col("concluidas") > 0)
        .select("programa", "dias", "em_risco", "concluidas", (100 * (1 - unfinished)).alias("percentual_concluido"))
    )


CUBE_COLUMNS = ("uf", "programa", "modalidade", "situacao")


def portfolio_cube(enriched: DataFrame) -> DataFrame:
    """Totals by state, programme, modality and status, and for every subset of these columns.

    ``nivel`` tells the subsets apart: it adds 8, 4, 2 and 1 for each column,
    in that order, that is summed over. Projects are totalled by all four
    columns first, so that only those few totals are repeated for the subsets.
    """
    sums = ("unidades_previstas", "unidades_entregues", "valor_total", "valor_repassado")
    types = ("bigint", "bigint", "decimal(28,2)", "decimal(28,2)")
    finest = enriched.groupBy(*CUBE_COLUMNS).agg(F.count(F.lit(1)).alias("projetos"), *(F.sum(c).alias(c) for c in sums))
    return finest.cube(*CUBE_COLUMNS).agg(
        F.grouping_id().cast("bigint").alias("nivel"),
        F.sum("projetos").alias("projetos"),
        *(F.sum(c).cast(t).alias(c) for c, t in zip(sums, types)),
    )


def works_timeline(enriched: DataFrame, as_of: dt.date) -> DataFrame:
    """Per state and month: works started and finished, and works under way at its end with their value.

    Covers every month from the first start to the last full one before
    ``as_of``. Works under way, and completed ones that ended no earlier than
    they began, are counted per state and month first; the running totals then
    see one row per month.
    """
    done = F.col("situacao") == STATUS_COMPLETED
    works = enriched.where(
        F.col("dt_inicio").isNotNull() & ((F.col("situacao") == STATUS_UNDER_WAY) | (done & (F.col("dt_conclusao_real") >= F.col("dt_inicio"))))
    )
    value = F.coalesce("valor_total", F.lit(Decimal(0)).cast("decimal(18,2)"))
    started = F.struct(F.trunc("dt_inicio", "month").alias("mes"), F.lit(1).alias("i"), F.lit(0).alias("c"), value.cast("decimal(19,2)").alias("v"))
    ended = F.struct(F.trunc("dt_conclusao_real", "month").alias("mes"), F.lit(0).alias("i"), F.lit(1).alias("c"), (-value).cast("decimal(19,2)").alias("v"))
    changes = works.select("uf", F.inline(F.when(done, F.array(started, ended)).otherwise(F.array(started))))
    monthly = changes.groupBy("uf", "mes").agg(F.sum("i").alias("i"), F.sum("c").alias("c"), F.sum("v").cast("decimal(28,2)").alias("v"))
    first = changes.agg(F.min("mes")).scalar()
    last = F.add_months(F.trunc(F.lit(as_of), "month"), -1)
    months = F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    quiet = monthly.select("uf").distinct().select(
        "uf", F.explode(months).alias("mes"), F.lit(0).alias("i"), F.lit(0).alias("c"), F.lit(Decimal(0)).cast("decimal(28,2)").alias("v")
    )
    every = monthly.where(F.col("mes") <= last).union(quiet).groupBy("uf", "mes").agg(*(F.sum(x).alias(x) for x in "icv"))
    so_far = Window.partitionBy("uf").orderBy("mes")
    return every.select(
        "uf",
        "mes",
        F.col("i").alias("iniciadas"),
        F.col("c").alias("concluidas"),
        F.sum(F.col("i") - F.col("c")).over(so_far).alias("em_obra"),
        F.sum("v").over(so_far).cast("decimal(28,2)").alias("valor_em_obra"),
    )
