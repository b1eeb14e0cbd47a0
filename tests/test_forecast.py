"""The payment forecast against last year's months, and on a few payments made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from moradia.plans import entrypoints, forecast
from moradia.sources.tables import read_raw

START = dt.date(2025, 1, 1)


@pytest.mark.parametrize("folder_name", ["sf0001", "sf001", "odd"])
def test_forecast_errs_less_than_repeating_last_year(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    rows = entrypoints.payment_forecast(spark, folder).collect()
    months = forecast.monthly_paid(read_raw(spark, folder, "pagamentos"), read_raw(spark, folder, "projetos")).collect()
    paid = {(r.programa, r.mes): r.pago for r in months}
    assert {(r.programa, r.mes) for r in rows} == {(p, dt.date(2025, m, 1)) for p in {p for p, mes in paid if mes < START} for m in range(1, 13)}
    assert all(r.pago == paid.get((r.programa, r.mes), 0) for r in rows)
    last_year = sum(abs(paid.get((r.programa, r.mes.replace(year=2024)), 0) - r.pago) for r in rows)
    assert sum(abs(r.previsto - float(r.pago)) for r in rows) < float(last_year)


def test_year_is_spread_as_usual_and_later_payments_are_not_used(spark):
    projects = spark.createDataFrame([(1, "b"), (1, "a"), (1, None), (2, None), (3, "new"), (4, "old")], "id_projeto long, programa string")
    payments = [
        (1, "2023-12-05", 30), (1, "2023-1-5", 10), (1, "2024-12-31", 60), (1, "2024-06-01", 60), (2, "2024-12-01", 120), (9, "2024-06-30", 0),
        (4, "2015-03-01", 5), (1, "junk", 7), (1, "2024-12-01", None),
    ]
    later = [(1, "2025-12-01", 1), (3, "2025-01-01", 9), (2, "2026-01-01", 4)]

    def months(rows):
        df = spark.createDataFrame([(p, d, None if v is None else Decimal(v), "Pago") for p, d, v in rows], "id_projeto long, dt_pagamento string, valor_pago decimal(18,2), status_pagamento string")
        return {(r.programa, r.mes.month): (r.previsto, r.pago) for r in forecast.payment_forecast(df, projects, START).collect()}

    found, without = months(payments + later), months(payments)
    assert len(found) == 36 and {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in without.items()}
    # December has 3/4 of both years' money, June 1/4 of the last year's, January 1/4 of the year before.
    assert {k: pytest.approx(v[0]) for k, v in found.items() if v[0]} == {
        ("a", 12): 90, ("a", 6): 15, ("a", 1): 15, (None, 12): 90, (None, 6): 15, (None, 1): 15,
    }
    assert {k: v[1] for k, v in found.items() if v[1]} == {("a", 12): 1}
    assert months([]) == {}
