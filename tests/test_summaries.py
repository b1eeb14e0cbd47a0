"""Summaries of projects against values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from moradia.plans import summaries

MONEY = "valor_total decimal(18,2), valor_repassado decimal(18,2)"


def test_money_not_matched_by_dwellings(spark):
    def project(number, total, paid, planned, delivered, status="Em execução"):
        money = [None if v is None else Decimal(v) for v in (total, paid)]
        return (number, "p", "m", "SP", status, *money, planned, delivered)

    projects = [
        project(1, "100.00", "50.00", 3, 1),  # 50 - 33.333... = 16.67
        project(2, "0.01", "0.01", 2, 1),  # half a cent rounds up
        project(3, "100.00", "50.00", 2, 1),  # even
        project(4, "9999999999999999.99", "9999999999999999.99", 1000, 999),
        project(5, "100.00", "50.00", 2, 0, "Concluído"),
        project(6, "0.00", "0.00", 2, 0),
        project(7, "100.00", "50.00", 0, 0),
        project(8, "100.00", None, 2, 0),
        project(9, "100.00", "50.00", 2, None),
        project(10, "100.00", "10.00", 2, 2),
    ]
    columns = f"id_projeto long, nome_projeto string, nome_municipio string, uf string, situacao string, {MONEY}, "
    df = spark.createDataFrame(projects, columns + "unidades_previstas long, unidades_entregues long")
    found = {r["id_projeto"]: r for r in summaries.paid_not_built(df).collect()}
    assert {k: r["valor_descoberto"] for k, r in found.items()} == {1: Decimal("16.67"), 2: Decimal("0.01"), 4: Decimal("10000000000000.00")}
    assert found[1]["percentual_repasse"] == 50 and found[1]["percentual_entregue"] == pytest.approx(100 / 3)


def test_works_under_way_count_in_the_completion_curve(spark):
    projects = [
        ("A", "Concluído", "2026-01-01", "2026-01-11"),
        ("A", "Concluído", "2026-01-01", "2026-01-11"),
        ("A", "Em execução", "2026-04-11", "2026-04-12"),  # 20 days so far
        ("A", "Concluído", "2026-01-01", "2026-01-31"),
        ("A", "Concluído", "2026-01-31", "2026-01-01"),
        ("A", "Concluído", "2026-01-31", None),
        ("A", "Suspenso", "2026-01-01", "2026-01-11"),
        (None, "Concluído", "2026-01-01", "2026-01-01"),
        (None, "Em execução", "2026-1-1", None),
        ("B", "Em execução", "2026-01-01", None),
    ]
    df = spark.createDataFrame(projects, "programa string, situacao string, dt_inicio string, dt_conclusao_real string")
    got = sorted(map(tuple, summaries.completion_curve(df, dt.date(2026, 5, 1)).collect()), key=repr)
    assert [r[:4] for r in got] == [("A", 10, 4, 2), ("A", 30, 1, 1), (None, 0, 2, 1)]
    assert [r[4] for r in got] == [pytest.approx(50), 100, pytest.approx(50)]
