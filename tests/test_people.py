"""People told apart by tax id; all ids are made up for the tests."""

import math
from decimal import Decimal

from moradia.plans import people
from moradia.sources.tables import load_portfolio


def test_slips_between_tax_ids(spark):
    typed = ["123.456.789-00", "12345678900", "12345678901", "21345678900", "1234567890", "123456789000", "11111111112", "11111111111", "1111111112", "31245678900", None, ""]
    df = spark.createDataFrame([(t,) for t in typed], "cpf string")
    found = sorted(map(tuple, people.near_tax_ids(df, df.limit(0)).collect()))
    assert found == [
        ("11111111112", "1111111112", "faltante", 1, 1),
        ("1234567890", "12345678900", "faltante", 1, 2),
        ("1234567890", "12345678901", "faltante", 1, 1),
        ("12345678900", "12345678901", "trocado", 2, 1),
        ("12345678900", "21345678900", "invertido", 2, 1),
    ]


def exact_cube(spark, tables):
    """Numbers of different people, by counting them group by group."""
    for name in ("beneficiarios", "projetos", "municipios"):
        getattr(tables, name).createOrReplaceTempView(name)
    query = """
        WITH people AS (
            SELECT regexp_replace(translate(cpf, '０１２３４５６７８９', '0123456789'), '[^0-9]', '') AS cpf, id_projeto,
                   CASE WHEN renda_mensal <= 2640 THEN 'Faixa 1' WHEN renda_mensal <= 4400 THEN 'Faixa 2' WHEN renda_mensal IS NOT NULL THEN 'Faixa 3' END AS faixa_renda
            FROM beneficiarios)
        SELECT uf, programa, faixa_renda, CAST(grouping_id() AS BIGINT) AS nivel, COUNT(DISTINCT cpf) AS pessoas
        FROM people LEFT JOIN projetos USING (id_projeto) LEFT JOIN municipios USING (id_municipio)
        WHERE length(cpf) = 11 AND cpf <> repeat(left(cpf, 1), 11)
        GROUP BY CUBE (uf, programa, faixa_renda)"""
    return {tuple(r[:4]): r[4] for r in spark.sql(query).collect()}


def test_cube_of_people_is_close_to_the_exact_one(spark, sf001, odd):
    for folder in (sf001, odd):
        expected = exact_cube(spark, load_portfolio(spark, folder))
        found = {tuple(r[:4]): r[4] for r in people.distinct_people_cube_job(spark, folder).collect()}
        assert found.keys() == expected.keys()
        assert all(abs(found[k] - n) <= math.ceil(0.02 * n) for k, n in expected.items())


def test_later_registrations_are_added_to_the_stored_people(spark, sf001, scratch):
    tables = load_portfolio(spark, sf001)
    first, later = tables.beneficiarios.where("id_beneficiario % 3 = 0"), tables.beneficiarios.where("id_beneficiario % 3 > 0 OR id_beneficiario IS NULL")
    # The later delivery comes twice, and repeats some earlier rows.
    for delivery, rows in (("1", first), ("2", later), ("2", later.union(first.limit(500)))):
        people.store_people(people.people_sketches(rows, tables.projetos, tables.municipios), scratch, delivery)
    expected = exact_cube(spark, tables)
    found = {tuple(r[:4]): r[4] for r in people.people_cube(spark.read.parquet(scratch)).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(found[k] - n) <= math.ceil(0.02 * n) for k, n in expected.items())


def test_small_groups_are_merged_into_larger_areas_or_withheld(spark):
    projects = [(1, 10, "p"), (2, 11, "p"), (3, 20, "p"), (4, None, "p"), (5, 11, "p"), (6, 30, "q"), (7, 40, "p")]
    # People by project; project 9 does not exist and municipality 40 has no state.
    housed = {1: range(10, 13), 2: range(20, 22), 5: range(20, 22), 3: range(30, 32), 4: [40], 6: [50], 7: range(60, 63), 9: range(70, 80)}
    people_rows = [(project, f"123456789{n}", Decimal(1)) for project, numbers in housed.items() for n in numbers]
    found = people.open_beneficiary_data(
        spark.createDataFrame(people_rows * 2, "id_projeto long, cpf string, renda_mensal decimal(18,2)"),
        spark.createDataFrame(projects, "id_projeto long, id_municipio long, programa string"),
        spark.createDataFrame([(10, "SP"), (11, "SP"), (20, "SP"), (30, "RJ"), (40, None)], "id_municipio long, uf string"),
        smallest=3,
    )
    assert {tuple(r) for r in found.collect()} == {
        ("municipio", "SP", 10, "p", "Faixa 1", 3), ("municipio", None, 40, "p", "Faixa 1", 3), ("uf", "SP", None, "p", "Faixa 1", 4),
    }
