"""Summaries and jobs on a few rows made up for the test, with their results written out."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from moradia.operators.cleaning import clean_projects
from moradia.plans import indicators, jobs, summaries
from moradia.rules import RiskRules
from moradia.schemas import BENEFICIARIOS, MUNICIPIOS, PAGAMENTOS, PROJETOS
from moradia.sources import Portfolio


def table(spark, schema, *rows):
    """Rows given by column name; the other columns are null."""
    return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema)


def cities(spark):
    return table(
        spark,
        MUNICIPIOS,
        {"id_municipio": 1, "nome_municipio": "A", "uf": "SP", "deficit_habitacional": 100},
        {"id_municipio": 2, "nome_municipio": "B", "uf": "SP", "deficit_habitacional": 90},
    )


def projects(spark):
    common = {"id_municipio": 1, "situacao": "Em execução", "valor_total": Decimal(100)}
    return table(
        spark,
        PROJETOS,
        {**common, "id_projeto": 7, "valor_repassado": Decimal(60), "unidades_previstas": 30, "unidades_entregues": 10},
        {**common, "id_projeto": None, "valor_repassado": Decimal(25), "unidades_previstas": 5, "unidades_entregues": 5},
    )


def payments(spark):
    return table(
        spark,
        PAGAMENTOS,
        {"id_projeto": 7, "valor_pago": Decimal(40), "status_pagamento": "Pago", "etapa": "Estrutura"},
        {"id_projeto": 7, "valor_pago": Decimal(9), "status_pagamento": "Pendente", "etapa": "Estrutura"},
        {"id_projeto": None, "valor_pago": Decimal(3), "status_pagamento": "Pago", "etapa": "Entrega"},
    )


def test_projects_without_id_stay_in_the_reconciliation(spark):
    rows = summaries.transfer_reconciliation(payments(spark), projects(spark)).collect()
    found = {r.id_projeto: (r.pagamentos_pagos, r.valor_pago_total, r.diferenca) for r in rows}
    assert found == {7: (1, Decimal(40), Decimal(20)), None: (0, Decimal(0), Decimal(25))}


def test_projects_without_id_count_in_their_state(spark):
    (row,) = summaries.transfer_gap_by_state(payments(spark), projects(spark), cities(spark)).collect()
    assert (row.uf, row.projetos, row.valor_repassado, row.valor_pago_total, row.projetos_divergentes) == ("SP", 2, 85, 40, 2)


def test_projects_without_id_house_nobody(spark):
    people = table(spark, BENEFICIARIOS, {"id_projeto": 7}, {"id_projeto": 7}, {"id_projeto": None})
    rows = summaries.beneficiaries_per_unit(people, projects(spark)).collect()
    assert {r.id_projeto: (r.beneficiarios, r.beneficiarios_por_unidade) for r in rows} == {7: (2, 0.2), None: (0, 0.0)}


def test_delivered_units_count_once_in_the_deficit_ranking(spark):
    rows = summaries.deficit_priority_ranking(projects(spark), cities(spark)).collect()
    assert [(r.id_municipio, r.lacuna) for r in sorted(rows, key=lambda r: r.posicao_na_uf)] == [(2, 90), (1, 65)]


def test_a_transfer_one_cent_under_half_is_low_at_any_size(spark):
    total = Decimal("9000000000000000.00")
    rows = [
        {"id_projeto": i, "id_municipio": 1, "situacao": "Contratado", "valor_total": total, "valor_repassado": total / 2 - cent}
        for i, cent in ((1, Decimal("0.01")), (2, Decimal(0)))
    ]
    low, _ = indicators.transfer_signals(F.col("valor_total"), F.col("valor_repassado"), RiskRules())
    assert [r[0] for r in table(spark, PROJETOS, *rows).orderBy("id_projeto").select(low).collect()] == [True, False]


def test_year_zero_is_no_date(spark):
    raw = table(spark, PROJETOS, {"id_projeto": 1, "dt_inicio": "0000-01-01"}, {"id_projeto": 2, "dt_inicio": "0001-01-01"})
    assert {r.id_projeto: r.dt_inicio for r in clean_projects(raw).collect()} == {1: None, 2: dt.date(1, 1, 1)}


def test_published_reports_return_their_rows(spark):
    people = table(spark, BENEFICIARIOS, {"id_projeto": 7, "id_beneficiario": 1, "sexo": "F", "renda_mensal": Decimal(1000)})
    found = jobs.portfolio_sql_reports(spark, Portfolio(cities(spark), projects(spark), payments(spark), people)).collect()
    stages = {row["etapa"]: row["soma_valores_pg"] for row in (json.loads(r.linha) for r in found if r.relatorio == "vw_pagamentos_por_etapa")}
    assert stages == {"Estrutura": 40.0, "Entrega": 3.0}
    assert {r.relatorio for r in found} >= {"state_overview", "beneficiary_profile"}


def test_a_refresh_restarts_after_a_half_written_manifest_and_for_another_date(spark, sf0001, scratch):
    first = jobs.refresh_portfolio(spark, sf0001, scratch, dt.date(2026, 5, 1), run_id="r").where("atrasado").count()
    assert first > 0
    # A stop while a manifest is written leaves a folder without data files.
    spark.createDataFrame([], jobs._MANIFEST_SCHEMA).limit(0).write.mode("overwrite").parquet(f"{scratch}/indicators/_manifest.parquet")
    assert jobs.layer_run(spark, f"{scratch}/indicators") is None
    assert jobs.refresh_portfolio(spark, sf0001, scratch, dt.date(2026, 5, 1), run_id="r").where("atrasado").count() == first
    assert jobs.refresh_portfolio(spark, sf0001, scratch, dt.date(2015, 1, 1), run_id="r").where("atrasado").count() == 0
