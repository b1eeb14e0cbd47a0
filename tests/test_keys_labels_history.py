"""Unique keys, standard labels and the project history, on a few rows made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from moradia.plans import summaries
from moradia.plans.history import merge_export
from moradia.plans.keys import enforce_keys, kept_rows
from moradia.plans.labels import standardize_labels
from moradia.schemas import BENEFICIARIOS, MUNICIPIOS, PAGAMENTOS, PROJETOS
from moradia.sources import Portfolio
from moradia.sources.tables import load_portfolio
from tests.test_expected_values import table


def portfolio(spark):
    return Portfolio(
        table(spark, MUNICIPIOS, {"id_municipio": 1, "uf": "SP"}, {"id_municipio": 2, "uf": "sp "}, {"id_municipio": 3, "uf": "sp "}),
        table(
            spark,
            PROJETOS,
            {"id_projeto": 1, "id_municipio": 1, "situacao": "CONCLUÍDO"},
            {"id_projeto": 1, "id_municipio": 1, "situacao": "CONCLUÍDO"},
            {"id_projeto": 2, "id_municipio": 1, "situacao": "Em execucao "},
            {"id_projeto": 2, "id_municipio": 1, "situacao": None},
            {"id_projeto": 3, "id_municipio": 9},
            {"id_projeto": None, "id_municipio": None},
            {"id_projeto": None, "id_municipio": 1},
        ),
        table(spark, PAGAMENTOS, {"id_pagamento": 1, "id_projeto": 1}, {"id_pagamento": 2, "id_projeto": 2}, {"id_pagamento": 3}),
        table(spark, BENEFICIARIOS, {"id_beneficiario": 1, "id_projeto": 3, "sexo": "f"}, {"id_projeto": 1}, {"id_projeto": 1}),
    )


def test_keys_are_enforced_once(spark, scratch):
    raw = portfolio(spark)
    assert [tuple(r) for r in enforce_keys(spark, raw, f"{scratch}/a").collect()] == [
        ("projetos", 7, 1, 2, 1, 3), ("pagamentos", 3, 0, 0, 1, 2), ("beneficiarios", 3, 1, 0, 1, 1),
    ]
    kept = Portfolio(raw.municipios, *(kept_rows(spark, f"{scratch}/a", name) for name in ("projetos", "pagamentos", "beneficiarios")))
    assert [tuple(r)[2:] for r in enforce_keys(spark, kept, f"{scratch}/b").collect()] == [(0, 0, 0, 3), (0, 0, 0, 2), (0, 0, 0, 1)]


def test_labels_have_one_spelling(spark, scratch):
    found = {(r.coluna, r.original): r.padrao for r in standardize_labels(spark, portfolio(spark), f"{scratch}/a").collect()}
    assert found == {
        ("uf", "SP"): "sp ", ("uf", "sp "): "sp ", ("situacao", "CONCLUÍDO"): "Concluído", ("situacao", "Em execucao "): "Em execução", ("sexo", "f"): "F",
    }
    written = load_portfolio(spark, f"{scratch}/a")
    assert sorted(r.situacao or "" for r in written.projetos.collect()) == ["", "", "", "", "Concluído", "Concluído", "Em execução"]
    again = standardize_labels(spark, written, f"{scratch}/b").collect()
    assert again and all(r.original == r.padrao for r in again)


def test_history_keeps_each_version(spark, scratch):
    def export(*rows):
        return table(spark, PROJETOS, *({"id_projeto": i, "situacao": s, "dt_conclusao_real": d} for i, s, d in rows))

    days = [dt.date(2020, 1, 1), dt.date(2021, 1, 1), dt.date(2022, 1, 1)]
    merge_export(spark, scratch, export((1, "a", None), (1, "a", None), (2, None, None), (3, "x", None), (3, "y", None), (None, "z", None)), days[0])
    merge_export(spark, scratch, export((1, "b", "2020-5-1"), (2, None, None), (4, "a", None)), days[1])
    last = export((1, "b", "2020-05-01"), (4, None, None))
    expected = [
        (1, "a", None, days[0], days[1]), (1, "b", dt.date(2020, 5, 1), days[1], None), (2, None, None, days[0], None),
        (4, "a", None, days[1], days[2]), (4, None, None, days[2], None),
    ]
    for _ in range(2):
        assert sorted(map(tuple, merge_export(spark, scratch, last, days[2]).collect()), key=lambda r: (r[0], r[3])) == expected
    assert spark.read.parquet(f"{scratch}/rejeitadas").count() == 3
    closed = spark.read.parquet(f"{scratch}/encerradas")
    assert sorted((r.id_projeto, r.exportado_em) for r in closed.collect()) == [(1, days[1]), (4, days[2])]
    with pytest.raises(ValueError):
        merge_export(spark, scratch, last, days[1])


def test_timeline_and_cube_totals(spark):
    schema = "uf string, programa string, modalidade string, situacao string, unidades_previstas long, unidades_entregues long, valor_total decimal(18,2), valor_repassado decimal(18,2), dt_inicio date, dt_conclusao_real date"
    rows = [
        ("SP", "p", None, "Em execução", 3, None, Decimal(5), None, dt.date(2026, 1, 31), dt.date(2026, 2, 1)),
        ("SP", None, None, "Concluído", 4, 1, Decimal(7), Decimal(2), dt.date(2026, 2, 1), dt.date(2026, 4, 1)),
        (None, "p", None, "Concluído", None, None, None, None, dt.date(2026, 2, 1), dt.date(2026, 1, 1)),
    ]
    enriched = spark.createDataFrame(rows, schema)
    months = summaries.works_timeline(enriched, dt.date(2026, 5, 1)).orderBy("mes").collect()
    assert [(r.uf, r.mes.month, r.iniciadas, r.concluidas, r.em_obra, r.valor_em_obra) for r in months] == [
        ("SP", 1, 1, 0, 1, 5), ("SP", 2, 1, 0, 2, 12), ("SP", 3, 0, 0, 2, 12), ("SP", 4, 0, 1, 1, 5),
    ]
    cube = summaries.portfolio_cube(enriched).collect()
    assert [tuple(r)[:5] + tuple(r)[5:] for r in cube if r.nivel == 15] == [(None, None, None, None, 15, 3, 7, 1, 12, 2)]
    assert {(r.uf, r.projetos, r.valor_total) for r in cube if r.nivel == 7} == {("SP", 2, 12), (None, 1, None)}
