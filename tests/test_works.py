"""The pace of works against the plain formula, on made-up works, and orders of stages by hand."""

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest

from moradia.plans import works

START = dt.date(2020, 1, 1)
AS_OF = dt.date(2026, 5, 1)


def made_up_works(n, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        programme, state, units = rng.choice("AAB") if rng.random() < 0.9 else None, rng.choice(["SP", "SP", "RJ", None]), rng.choice([1, 2, 10, 50, 333])
        days = int(rng.expovariate(1 / 40) * (2 if programme == "A" else 1) * (1 + math.log2(units) / 4)) // 5 * 5
        if rng.random() < 0.7:
            rows.append((programme, state, "Concluído", str(START), str(START + dt.timedelta(days)), units, days, True))
        else:
            rows.append((programme, state, "Em execução", str(AS_OF - dt.timedelta(days)), None, units, days, False))
    return rows


def gradient(rows, coefficient):
    """Of the penalised log partial likelihood, by going through all open works for each finished one."""
    factors = list(coefficient)

    def x(row):
        own = {("programa", row[0]): 1.0, ("uf", row[1]): 1.0, ("unidades_previstas", None): math.log2(row[5])}
        return np.array([own.get(f, 0.0) for f in factors])

    beta, total = np.array(list(coefficient.values())), np.zeros(len(factors))
    table = np.array([x(r) for r in rows])
    weight, days = np.exp(table @ beta), np.array([r[6] for r in rows])
    for row, own in zip(rows, table):
        if row[7]:
            left = days >= row[6]
            total += own - weight[left] @ table[left] / weight[left].sum()
    return total - beta


def test_coefficients_are_the_maximum(spark):
    rows = made_up_works(400, 6)
    left_out = [("A", "SP", "Concluído", str(START), str(START), u, 0, True) for u in (None, 0)] + [("C", "SP", "Suspenso", str(START), None, 5, 0, False)]
    df = spark.createDataFrame([r[:6] for r in rows + left_out], "programa string, uf string, situacao string, dt_inicio string, dt_conclusao_real string, unidades_previstas long")
    found = works.delay_drivers(df.repartition(4), AS_OF).collect()
    coefficient = {(r.fator, r.valor): math.log(r.razao) for r in found}
    assert len(found) == 3 + 3 + 1
    # The likelihood is concave, so only its maximum has no slope.
    assert np.abs(gradient(rows, coefficient)).max() < 1e-5
    assert {(r.fator, r.valor): r.obras for r in found if r.fator != "programa"} == {
        **{("uf", s): sum(r[1] == s for r in rows) for s in ("SP", "RJ", None)}, ("unidades_previstas", None): 400,
    }


def test_no_works(spark):
    df = spark.createDataFrame([], "programa string, uf string, situacao string, dt_inicio string, dt_conclusao_real string, unidades_previstas long")
    assert works.delay_drivers(df, AS_OF).collect() == []


def test_orders_of_stages(spark):
    def paid(project, *stages):
        return [(project, stage, day, "Pago") for stage, day in stages]

    payments = [
        *paid(1, ("a", "2020-01-01"), ("b", "2020-01-02"), ("c", "2020-01-03"), ("a", "2020-02-01")),
        *paid(2, ("a", "2020-01-01"), ("b", "2020-01-01"), ("c", "2020-1-5"), ("b", "junk")),
        *paid(3, ("c", "2020-01-01"), ("a", "2020-01-02")),
        *paid(9, ("c", "2020-01-01"), ("a", "2020-01-02")),  # no such project
    ]
    projects = [(1, "Concluído", "2021-01-01", "2021-01-02"), (1, "Suspenso", None, None), (2, "Contratado", "2027-01-01", None), (3, "Contratado", "2026-04-30", None)]
    found = works.stage_patterns(
        spark.createDataFrame(payments, "id_projeto long, etapa string, dt_pagamento string, status_pagamento string"),
        spark.createDataFrame(projects, "id_projeto long, situacao string, dt_conclusao_prevista string, dt_conclusao_real string"),
        AS_OF, Decimal("0.3"),
    )
    assert {r.padrao: (r.projetos, pytest.approx(r.percentual_atrasado)) for r in found.collect()} == {
        "a > b": (1, 100), "a > c": (2, 50), "b > c": (2, 50), "a > b > c": (1, 100), "c > a": (1, 100),
    }
