"""Every job with reference SQL, on small random tables full of awkward rows.

The tables are made up for the test (fixed seed): null and orphan keys,
exact duplicate rows, one project holding a third of the payments, labels in
other case, padded or with decomposed accents, incomes on the band limits,
zero, negative and very large amounts, and malformed dates.
"""

import random
from decimal import Decimal

import pytest

from moradia.plans import entrypoints, reference_sql, reference_sql_names
from moradia.schemas import ATENDIMENTOS_ANTERIORES, BENEFICIARIOS, MUNICIPIOS, PAGAMENTOS, PROJETOS
from moradia.sources.tables import write_table
from tests.compare import diff_rows, duckdb_rows

DECOMPOSED_E = "e\u0301"


def money(rng, low=-1000, high=50_000_000):
    roll = rng.random()
    if roll < 0.06:
        return None
    if roll < 0.1:
        return Decimal("0.00")
    if roll < 0.12:
        return Decimal("9999999999999.99")
    return Decimal(rng.randint(low * 100, high * 100)) / 100


def date_text(rng):
    return rng.choice([
        None, "", "  ", "2019-3-7", "2021-02-30", "2020-13-05", "07/03/2019", "20190307", "junk",
        " 2020-01-01", "2020-1-1 ", "2012-01-01", "2026-12-31", "2026-05-01", "2026-04-30",
    ] + [f"{rng.randint(2012, 2026)}-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}" for _ in range(12)])


def with_duplicates(rng, rows, share=0.05):
    return rows + [rng.choice(rows) for _ in range(int(len(rows) * share))]


def build_tables(rng):
    states = ["SP", "RJ", "MG", "sp", None, "BA"]
    names = ["Santa Rita", "Santa Rita ", "S" + "ão Jose" + DECOMPOSED_E, "São José", None, "Itaú"]
    municipios = [
        (i, rng.choice(names), rng.choice(states), rng.choice([None, rng.randint(1000, 10**6)]),
         rng.choice([None, rng.random()]), rng.choice([None, 0, rng.randint(1, 20000)]))
        for i in range(1, 41)
    ]
    statuses = ["Concluído", "Em execução", "Contratado", "Aprovado", "Em análise", "Suspenso", "Cancelado",
                "Conclu" + "i\u0301" + "do", "Concluido", " Concluído", "em execução", "Em Execução",
                "Em analise", None]
    modalities = ["Faixa 1", "Faixa 2", "Faixa 3", "faixa 1", "Faixa 1 ", None]
    programmes = ["Morar Melhor", "MORAR MELHOR", "Casa Própria", None]
    projetos = []
    for i in range(300):
        total = money(rng)
        transfer = rng.choice([money(rng), total, None if total is None else total / 2,
                               None if total is None else total + Decimal("0.01")])
        if transfer is not None:
            transfer = transfer.quantize(Decimal("0.01"))
        projetos.append((
            rng.choice([None] + list(range(1, 260)) + [17] * 5),
            rng.choice([None, *range(1, 46)]),
            rng.choice(["P", "Projeto longo " * 20, None, f"Projeto {i}"]),
            rng.choice(programmes), rng.choice(modalities), rng.choice(["T1", "T2", None]),
            rng.choice(statuses), rng.choice([None, 0, rng.randint(1, 500)]),
            rng.choice([None, 0, rng.randint(0, 600)]), total, transfer,
            date_text(rng), date_text(rng), date_text(rng),
        ))
    stages = ["Início de Obra", "Fundação", "Estrutura", "ESTRUTURA", "Fundaca" + "\u0303" + "o", None]
    pay_status = ["Pago", "Pago", "Pendente", "Estornado", "pago", "PAGO ", None]
    pagamentos = [
        (rng.choice([None, *range(1, 1500)]), 17 if rng.random() < 0.33 else rng.choice([None, *range(1, 280)]),
         rng.choice(stages), money(rng, -500, 2_000_000), date_text(rng), rng.choice(pay_status))
        for _ in range(2000)
    ]
    cpfs = ["123.456.789-09", "\t123.456.789-09 ", "12345678909", "123.456.789-0", "", None,
            "１２３.４５６.７８９-０９", "123.456.789-09\xa0", "123,456.789-09"]
    labels = ["Faixa 1", " FAIXA 2 ", "Faixa 3", "Até R$ 2.640", "At" + DECOMPOSED_E + " R$ 2.640", "Ate R$ 2.640",
              "R$ 2.641 a R$ 4.400", "Faixa 3 - acima de R$ 4.400", "Acima de R$ 4.401", "Faixa 10", "N/A", None]
    incomes = [None, Decimal("0.00"), Decimal("-10.00"), Decimal("2640.00"), Decimal("2640.01"),
               Decimal("4400.00"), Decimal("4400.01"), Decimal("9999999.99")]
    beneficiarios = [
        (rng.choice([None, *range(1, 1200)]), rng.choice([None, 17, *range(1, 280)]), rng.choice(cpfs),
         rng.choice(["F", "M", "f", "Feminino", None]),
         rng.choice(incomes) if rng.random() < 0.4 else Decimal(rng.randint(0, 900000)) / 100, rng.choice(labels))
        for _ in range(1500)
    ]
    slips = ["123.456.789-08", "12345678990", "1234567809", "21345678909", "1111111111", "111.111.111-11", "12345678"]
    atendimentos = [
        (rng.choice([None, *range(1, 400)]), rng.choice([None, 17, *range(1, 280)]), rng.choice(cpfs + slips), date_text(rng))
        for _ in range(400)
    ]
    return {
        "municipios": (municipios, MUNICIPIOS),
        "projetos": (with_duplicates(rng, projetos), PROJETOS),
        "pagamentos": (with_duplicates(rng, pagamentos), PAGAMENTOS),
        "beneficiarios": (with_duplicates(rng, beneficiarios), BENEFICIARIOS),
        "atendimentos_anteriores": (with_duplicates(rng, atendimentos), ATENDIMENTOS_ANTERIORES),
    }


@pytest.fixture(scope="module")
def random_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("random-portfolio"))
    for name, (rows, schema) in build_tables(random.Random(2024)).items():
        write_table(spark.createDataFrame(rows, schema).repartition(3), folder, name)
    return folder


@pytest.mark.parametrize("name", [n for n in reference_sql_names() if hasattr(entrypoints, n)])
def test_job_matches_reference_sql_on_random_tables(spark, random_folder, name):
    df = getattr(entrypoints, name)(spark, random_folder)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(random_folder, reference_sql(name))
    assert df.columns == cols
    assert diff_rows(rows, expected) == []


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-portfolio"))
    for name, (_, schema) in build_tables(random.Random(1)).items():
        write_table(spark.createDataFrame([], schema), folder, name)
    return folder


@pytest.mark.parametrize("name", [n for n in reference_sql_names() if hasattr(entrypoints, n)])
def test_job_matches_reference_sql_on_empty_tables(spark, empty_folder, name):
    df = getattr(entrypoints, name)(spark, empty_folder)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(empty_folder, reference_sql(name))
    assert df.columns == cols
    assert diff_rows(rows, expected) == []


@pytest.mark.parametrize("folder_name", ["random", "sf0.01", "odd"])
def test_salted_payment_join_matches_reference_sql(spark, random_folder, sf001, odd, folder_name):
    from moradia.operators import cleaning
    from moradia.sources.tables import read_raw

    folder = {"random": random_folder, "sf0.01": sf001, "odd": odd}[folder_name]
    df = cleaning.clean_payments(read_raw(spark, folder, "pagamentos"), read_raw(spark, folder, "projetos"),
                                 broadcast_rows=0)
    cols, expected = duckdb_rows(folder, reference_sql("clean_payments"))
    assert df.columns == cols
    assert diff_rows([tuple(r) for r in df.collect()], expected) == []
