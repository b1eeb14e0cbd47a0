"""Edge cases of the cleaning rules, reports and indicators on small built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from moradia.operators import cleaning
from moradia.plans import indicators, reports, summaries
from moradia.schemas import BENEFICIARIOS, MUNICIPIOS, PAGAMENTOS, PROJETOS
from moradia.sources.csv import normalize_header

AS_OF = dt.date(2026, 5, 1)
D = Decimal


def project(**values):
    row = dict.fromkeys(PROJETOS.fieldNames())
    row.update(values)
    return tuple(row[c] for c in PROJETOS.fieldNames())


def projects(spark, *rows):
    return spark.createDataFrame(list(rows), PROJETOS)


def municipalities(spark, *rows):
    full = [tuple(list(r) + [None] * (6 - len(r))) for r in rows]
    return spark.createDataFrame(full, MUNICIPIOS)


def test_header_tidying():
    assert normalize_header(" Valor Total ") == "valor_total"
    assert normalize_header("a  b") == "a__b"
    assert normalize_header(" ID PROJETO\t") == "id_projeto"


def test_dates_parse_strictly(spark):
    texts = ["2020-01-31", "2020-1-5", "2020-02-30", "31/01/2020", "", "   ", None, "2020-13-05",
             "20190307", " 2019-03-07", "2019-003-07", "junk", "2020-02-29", "2019-02-29"]
    rows = projects(spark, *(project(id_projeto=i, dt_inicio=t) for i, t in enumerate(texts)))
    got = dict(cleaning.clean_dates(rows).select("id_projeto", "dt_inicio").collect())
    expected = [dt.date(2020, 1, 31), dt.date(2020, 1, 5)] + [None] * 10 + [dt.date(2020, 2, 29), None]
    assert [got[i] for i in range(len(texts))] == expected


def test_status_conflict(spark):
    rows = projects(
        spark,
        project(id_projeto=1, situacao="Concluído", dt_conclusao_real="2020-01-01"),
        project(id_projeto=2, situacao="Suspenso", dt_conclusao_real="2020-01-01"),
        project(id_projeto=3, situacao=None, dt_conclusao_real="2020-01-01"),
        project(id_projeto=4, situacao="Suspenso", dt_conclusao_real=None),
        project(id_projeto=5, situacao="Concluído", dt_conclusao_real="2020-02-30"),
        project(id_projeto=6, situacao="Concluido", dt_conclusao_real="2020-01-01"),
        project(id_projeto=7, situacao="Conclu" + "i\u0301" + "do", dt_conclusao_real="2020-01-01"),
    )
    got = dict(cleaning.flag_status_conflict(cleaning.clean_dates(rows)).select("id_projeto", "flag_inconsistencia").collect())
    assert got == {1: False, 2: True, 3: True, 4: False, 5: False, 6: True, 7: True}


def test_cap_transfers(spark):
    rows = projects(
        spark,
        project(id_projeto=1, valor_repassado=D("120.00"), valor_total=D("100.00")),
        project(id_projeto=2, valor_repassado=D("100.00"), valor_total=D("100.00")),
        project(id_projeto=3, valor_repassado=None, valor_total=D("100.00")),
        project(id_projeto=4, valor_repassado=D("50.00"), valor_total=None),
    )
    got = {r[0]: (r[1], r[2]) for r in cleaning.cap_transfers(rows).select(
        "id_projeto", "valor_repassado", "flag_inconsistencia_valor").collect()}
    assert got == {
        1: (D("100.00"), "Valor Inconsistente"),
        2: (D("100.00"), "Valor Consistente"),
        3: (None, "Valor Consistente"),
        4: (D("50.00"), "Valor Consistente"),
    }


def beneficiaries(spark, rows):
    full = []
    for i, (cpf, renda, faixa) in enumerate(rows):
        full.append((i, 1, cpf, "F", renda, faixa))
    return spark.createDataFrame(full, BENEFICIARIOS)


def test_cpf_mask(spark):
    # Made-up tax ids for the test, none of them real.
    cpfs = ["000.000.000-00", "\t000.000.000-00 ", " 000.000.000-00 ", "０００.０００.０００-００",
            "00000000000", "000.000.000-0", "", None, "000. 000.000-00", "000,000.000-00"]
    df = beneficiaries(spark, [(c, None, None) for c in cpfs])
    got = [r[0] for r in cleaning.validate_cpf_mask(df).orderBy("id_beneficiario").select("flag_cpf_invalido").collect()]
    assert got == [False, False, False, False, True, True, True, True, True, True]


def test_income_band_limits(spark):
    incomes = [D("-1"), D("0"), D("2640.00"), D("2640.01"), D("4400.00"), D("4400.01"), None]
    df = beneficiaries(spark, [("x", v, None) for v in incomes])
    got = [r[0] for r in cleaning.derive_income_band(df).orderBy("id_beneficiario").select("faixa_calculada").collect()]
    assert got == ["Faixa 1", "Faixa 1", "Faixa 1", "Faixa 2", "Faixa 2", "Faixa 3", None]


def test_band_label_normalisation(spark):
    labels = ["ATÉ R$ 2.640", "faixa 10", "Faixa 3 - acima de R$ 4.400", "4.401+", "outra", None,
              " FAIXA 2 ", "Ate R$ 2.640", "Até R$ 2.640", "N/A", "Faixa 4", "R$ 2.641 a R$ 4.400"]
    df = beneficiaries(spark, [("x", None, label) for label in labels])
    got = [r[0] for r in cleaning.normalize_band_label(df).orderBy("id_beneficiario").select("faixa_normalizada").collect()]
    assert got == ["Faixa 1", "Faixa 1", "Faixa 2", "Faixa 3", None, None, "Faixa 2", "Faixa 1", None, None, None,
                   "Faixa 2"]


def test_band_reconciliation(spark):
    df = beneficiaries(spark, [("x", D("1000"), "Faixa 1"), ("x", D("5000"), "Faixa 1"), ("x", None, "Faixa 1"),
                               ("x", None, None), ("x", D("3000"), None)])
    got = [tuple(r) for r in cleaning.reconcile_income_band(df).orderBy("id_beneficiario").select(
        "faixa_renda", "faixa_renda_original", "flag_faixa_renda_inconsistente").collect()]
    assert got == [("Faixa 1", "Faixa 1", False), ("Faixa 3", "Faixa 1", True), (None, "Faixa 1", True),
                   (None, None, True), ("Faixa 2", None, True)]


def test_early_payments(spark):
    projetos = projects(spark, project(id_projeto=1, dt_inicio="2020-01-10"), project(id_projeto=2, dt_inicio=None),
                        project(id_projeto=3, dt_inicio="2020-01-10"), project(id_projeto=3, dt_inicio="2020-01-10"))
    pagamentos = spark.createDataFrame(
        [(1, 1, "Fundação", D("1.00"), "2020-01-09", "Pago"), (2, 1, "Fundação", D("1.00"), "2020-01-10", "Pago"),
         (3, 1, "Fundação", D("1.00"), None, "Pago"), (4, 99, "Fundação", D("1.00"), "2000-01-01", "Pago"),
         (5, None, "Fundação", D("1.00"), "2000-01-01", "Pago"), (6, 2, "Fundação", D("1.00"), "2000-01-01", "Pago"),
         (7, 3, "Fundação", D("1.00"), "2020-01-01", "Pago")],
        PAGAMENTOS,
    )
    got = sorted(tuple(r) for r in cleaning.flag_early_payments(pagamentos, projetos).select(
        "id_pagamento", "flag_data_invalida").collect())
    assert got == [(1, "Data Inválida"), (2, "Data Válida"), (3, "Data Válida"), (4, "Data Válida"),
                   (5, "Data Válida"), (6, "Data Válida"), (7, "Data Inválida"), (7, "Data Inválida")]
    per_project = {r[0]: r[1] for r in summaries.early_payments_by_project(pagamentos, projetos).select(
        "id_projeto", "pagamentos_antecipados").collect()}
    assert per_project == {1: 1, 3: 2}
    without_date = cleaning.flag_early_payments(pagamentos.drop("dt_pagamento"), projetos)
    assert {r[0] for r in without_date.select("flag_data_invalida").distinct().collect()} == {"Data não informada"}


def test_overdue_and_underfunded(spark):
    m = municipalities(spark, (1, "A", "SP"))
    p = projects(
        spark,
        project(id_projeto=1, id_municipio=1, nome_projeto="on", situacao="Em execução", dt_conclusao_prevista="2026-05-01"),
        project(id_projeto=2, id_municipio=1, nome_projeto="one", situacao="Em execução", dt_conclusao_prevista="2026-04-30"),
        project(id_projeto=3, id_municipio=1, nome_projeto="contract", situacao="Contratado", dt_conclusao_prevista="2020-01-01"),
        project(id_projeto=4, id_municipio=None, nome_projeto="orphan", situacao="Em execução", dt_conclusao_prevista="2020-01-01"),
    )
    got = [(r[0], r[1]) for r in reports.overdue_projects(p, m, AS_OF).select("nome_projeto", "dias_atraso").collect()]
    assert got == [("one", 1)]
    funded = projects(
        spark,
        project(id_projeto=1, id_municipio=1, nome_projeto="in", situacao="Aprovado", valor_total=D("100000.00"), valor_repassado=D("49994.00")),
        project(id_projeto=2, id_municipio=1, nome_projeto="out", situacao="Aprovado", valor_total=D("100000.00"), valor_repassado=D("49996.00")),
        project(id_projeto=3, id_municipio=1, nome_projeto="zero", situacao="Aprovado", valor_total=D("0.00"), valor_repassado=D("0.00")),
        project(id_projeto=4, id_municipio=1, nome_projeto="nostatus", situacao=None, valor_total=D("10.00"), valor_repassado=D("1.00")),
        project(id_projeto=5, id_municipio=1, nome_projeto="review", situacao="Em analise", valor_total=D("10.00"), valor_repassado=D("1.00")),
        project(id_projeto=6, id_municipio=1, nome_projeto="tie", situacao="Aprovado", valor_total=D("200000.00"), valor_repassado=D("99990.00")),
    )
    got = {r[0]: r[1] for r in reports.underfunded_projects(funded, m).select("nome_projeto", "valor_percentual").collect()}
    assert got == {"in": 49.99, "review": 10.0}


def test_beneficiary_profile_counts_null_ids_in_denominators(spark):
    p = projects(spark, project(id_projeto=1, programa="P", modalidade="Faixa 1"),
                 project(id_projeto=2, programa="P", modalidade="Faixa 2"))
    b = spark.createDataFrame([(1, 1, "x", "F", D("100"), None), (None, 1, "x", "M", None, None),
                               (3, 2, "x", "f", D("300"), None)], BENEFICIARIOS)
    row = reports.beneficiary_profile(b, p).collect()[0]
    assert (row.total_beneficiario, row.percent_fem, row.percent_benf, row.renda_media) == (2, 33.33, 66.67, 200.0)


def test_efficiency_and_deficit_edges(spark):
    m = municipalities(spark, (1, "A", "SP", None, None, 100), (2, "B", "RJ", None, None, 0), (3, "C", "MG", None, None, 50))
    p = projects(
        spark,
        project(id_projeto=1, id_municipio=1, situacao="Aprovado", unidades_entregues=10),
        project(id_projeto=2, id_municipio=1, situacao="Aprovado", unidades_entregues=10),
        project(id_projeto=3, id_municipio=1, situacao="Aprovado", unidades_entregues=10),
        project(id_projeto=4, id_municipio=2, situacao="Concluído", dt_inicio="2020-01-01", dt_conclusao_real="2020-01-11"),
        project(id_projeto=5, id_municipio=99, situacao="Concluído", unidades_entregues=5),
    )
    clean = cleaning.clean_projects(p)
    eff = {r[0]: tuple(r[1:]) for r in indicators.delivery_efficiency(clean, m).collect()}
    assert eff == {"SP": (0, 0, None, None), "RJ": (1, 0, 10.0, 100.0)}
    cov = {r[0]: tuple(r[1:]) for r in indicators.deficit_coverage(clean, m).collect()}
    assert cov == {"SP": (30, 100, 30.0), "RJ": (0, 0, None), "MG": (0, 50, 0.0)}


def test_top_k_ties_and_concentration(spark):
    m = municipalities(spark, (1, "B", "SP"), (2, "A", "SP"), (3, "C", "SP"))
    p = projects(
        spark,
        project(id_projeto=1, id_municipio=1, valor_total=D("10.00")),
        project(id_projeto=2, id_municipio=2, valor_total=D("10.00")),
        project(id_projeto=3, id_municipio=3, valor_total=D("5.00")),
        project(id_projeto=4, id_municipio=None, valor_total=D("25.00")),
    )
    top = [tuple(r) for r in indicators.top_municipalities(p, m, 1).collect()]
    assert top == [("A", "SP", D("10.00"))]
    share = indicators.investment_concentration(p, m, 1).collect()[0]
    assert share.valor == 20.0
    zero = projects(spark, project(id_projeto=1, id_municipio=1, valor_total=D("0.00")))
    assert indicators.investment_concentration(zero, m, 1).collect()[0].valor == 0.0


def test_risk_classes(spark):
    rows = [
        ("2026-04-30", D("1000"), D("250"), 25.0, True, "Alto"),
        ("2026-04-30", D("10000000"), D("10000000"), 100.0, True, "Alto"),
        ("2026-04-30", None, D("250"), None, True, "Alto"),
        ("2026-04-30", D("1000"), D("500"), 50.0, True, "Médio"),
        ("2026-06-01", D("10000000"), D("0"), 0.0, False, "Médio"),
        (None, D("0"), D("0"), None, False, "Médio"),
        ("2026-05-01", D("1000"), D("500"), 50.0, False, "Baixo"),
        ("2026-06-01", D("1000"), None, None, False, "Baixo"),
    ]
    p = projects(spark, *(project(id_projeto=i, situacao="Contratado", dt_conclusao_prevista=r[0], valor_total=r[1],
                                  valor_repassado=r[2]) for i, r in enumerate(rows)))
    m = municipalities(spark, (1, "A", "SP"))
    got = {r.id_projeto: (r.percentual_repasse, r.atrasado, r.risco)
           for r in indicators.project_risk(cleaning.clean_projects(p), m, AS_OF).collect()}
    assert got == {i: r[3:] for i, r in enumerate(rows)}


def test_consolidated_report_layout(spark, sf0001):
    from moradia.plans import entrypoints

    report = entrypoints.consolidated_report(spark, sf0001)
    assert len(report.columns) == 22 and report.columns[5] == "secao"
    parts = [entrypoints.delivery_efficiency, entrypoints.top_municipalities, entrypoints.modality_share,
             entrypoints.deficit_coverage, entrypoints.project_risk]
    assert report.count() == sum(part(spark, sf0001).count() for part in parts)
    assert report.where(F.col("secao").isNull()).count() == 0


def test_salted_join_equals_plain_join_with_hot_and_null_keys(spark):
    from moradia.operators.joins import hot_keys, salted_left_join

    # Made-up rows: key 1 holds most rows, many keys are null, right side repeats key 1.
    left = spark.createDataFrame([(i, 1 if i % 3 else (None if i % 2 else i)) for i in range(600)], "n long, k long")
    right = spark.createDataFrame([(1, "a"), (1, "b"), (4, "c"), (None, "z")], "k long, v string")
    hot = hot_keys(left, "k", share=0.2)
    assert hot == [1]
    salted = sorted(map(tuple, salted_left_join(left, right, "k", hot, salts=8).collect()), key=repr)
    plain = sorted(map(tuple, left.join(right, "k", "left").select("n", "k", "v").collect()), key=repr)
    assert salted == plain


def test_stage_sequence_gaps(spark):
    rows = [
        (1, 1, "Início de Obra", D("1.00"), "2020-01-10", "Pago"),
        (2, 1, "Fundação", D("1.00"), "2020-01-05", "Pago"),    # before the start of works
        (3, 1, "Estrutura", D("1.00"), "2020-02-01", "Pago"),
        (4, 1, "Cobertura", D("1.00"), "2020-01-20", "Pago"),   # before the structure
        (5, 1, "ESTRUTURA", D("1.00"), "2019-01-01", "Pago"),   # not a canonical label
        (6, 1, "Entrega", D("1.00"), "2019-01-01", "Pendente"), # not paid
        (7, 2, "Fundação", D("1.00"), "2020-01-01", "Pago"),
        (8, 2, "Fundação", D("1.00"), "junk", "Pago"),
        (9, None, "Fundação", D("1.00"), "2020-01-01", "Pago"),
    ]
    df = spark.createDataFrame(rows, PAGAMENTOS)
    got = {r[0]: tuple(r[1:]) for r in summaries.stage_sequence_gaps(df).collect()}
    assert got == {1: (4, 2, "Fundação"), 2: (1, 0, None)}


def test_clashing_headers_fail_early(spark):
    import pytest

    from moradia.sources.csv import normalize_headers

    df = spark.createDataFrame([(1, 2)], "`Valor Total` int, `valor_total` int")
    with pytest.raises(ValueError, match="valor_total"):
        normalize_headers(df)
