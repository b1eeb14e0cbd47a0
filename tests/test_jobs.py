"""Writing jobs: cleaned layer, CSV round trip, indicators and restartable refresh."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from moradia.operators import cleaning
from moradia.plans import jobs, reports, summaries
from moradia.schemas import PAGAMENTOS, PROJETOS, RAW_SCHEMAS
from moradia.sources.csv import read_csv_table, write_csv_table
from moradia.sources.tables import Portfolio, read_table, write_table

AS_OF = dt.date(2026, 5, 1)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_clean_portfolio_rerun_gives_the_same_layer(spark, sf0001, scratch):
    first = rows(jobs.clean_portfolio(spark, sf0001, scratch))
    layer = f"{scratch}/cleaned"
    tables = {n: rows(read_table(spark, layer, n)) for n in ("projetos", "pagamentos", "beneficiarios")}
    second = rows(jobs.clean_portfolio(spark, sf0001, scratch))
    assert first == second and len(first) == 20
    assert {n: rows(read_table(spark, layer, n)) for n in tables} == tables
    assert read_table(spark, layer, "projetos").count() == read_table(spark, sf0001, "projetos").count()


def test_missing_rule_column_fails_early(spark, sf0001, scratch):
    raw = f"{scratch}/raw"
    for name in ("municipios", "pagamentos", "beneficiarios"):
        write_table(read_table(spark, sf0001, name), raw, name)
    write_table(read_table(spark, sf0001, "projetos").drop("dt_conclusao_real"), raw, "projetos")
    with pytest.raises(ValueError, match="dt_conclusao_real"):
        jobs.clean_portfolio(spark, raw, f"{scratch}/out")


def test_untidy_headers_are_read_by_name(spark, sf0001, scratch):
    raw = f"{scratch}/raw"
    for name in ("municipios", "pagamentos", "beneficiarios"):
        write_table(read_table(spark, sf0001, name), raw, name)
    projetos = read_table(spark, sf0001, "projetos")
    untidy = projetos.toDF(*(" " + c.replace("_", " ").upper() + " " for c in projetos.columns))
    write_table(untidy, raw, "projetos")
    tidy = rows(jobs.clean_portfolio(spark, raw, f"{scratch}/a"))
    assert tidy == rows(jobs.clean_portfolio(spark, sf0001, f"{scratch}/b"))


def test_indicators_refuse_an_unfinished_or_foreign_layer(spark, sf0001, scratch):
    jobs.clean_portfolio(spark, sf0001, scratch, run_id="one")
    with pytest.raises(RuntimeError):
        jobs.build_indicators(spark, f"{scratch}/cleaned", scratch, AS_OF, expected_cleaning_run="two")
    jobs._write_manifest(spark, f"{scratch}/cleaned", "one", "started", None)
    with pytest.raises(RuntimeError):
        jobs.build_indicators(spark, f"{scratch}/cleaned", scratch, AS_OF)


def test_refresh_resumes_after_a_stop(spark, sf0001, scratch):
    whole = rows(jobs.refresh_portfolio(spark, sf0001, f"{scratch}/whole", AS_OF, run_id="r1"))
    # A run stopped after cleaning: the cleaned layer of run r2 is complete, the indicators are not.
    jobs.clean_portfolio(spark, sf0001, f"{scratch}/stopped", run_id="r2")
    jobs._write_manifest(spark, f"{scratch}/stopped/indicators", "r2", "started", AS_OF)
    resumed = rows(jobs.refresh_portfolio(spark, sf0001, f"{scratch}/stopped", AS_OF, run_id="r2"))
    assert resumed == whole
    # An old cleaned layer from another run is rebuilt, never read.
    again = rows(jobs.refresh_portfolio(spark, sf0001, f"{scratch}/stopped", AS_OF, run_id="r3"))
    assert again == whole
    written = {n for n in os.listdir(f"{scratch}/whole/indicators")}
    assert {f"{n}.parquet" for n in jobs.INDICATOR_TABLES} | {"consolidated_report.parquet"} <= written


def test_csv_round_trip(spark, sf0001, scratch):
    jobs.clean_portfolio(spark, sf0001, scratch)
    counts = dict(map(tuple, jobs.csv_export(spark, f"{scratch}/cleaned", f"{scratch}/csv").collect()))
    cleaned = read_table(spark, f"{scratch}/cleaned", "projetos")
    assert counts["projetos"] == cleaned.count()
    back = spark.read.schema(cleaned.schema).option("header", True).option("escape", '"').csv(f"{scratch}/csv/projetos")
    blank_to_null = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c)
                     for c, t in cleaned.dtypes]
    assert rows(back) == rows(cleaned.select(*blank_to_null))


def test_csv_ingest_reads_by_name_with_null_tokens_and_latin1(spark, scratch):
    # Made-up raw export for the test: columns out of order, a null token, accents, a quoted comma.
    text = ("situacao,ID PROJETO,valor_total,nome_projeto,unidades_previstas\n"
            'Concluído,1,1234.50,"Casa, Nova",3.0\n'
            "NA,2,,Ação,NULL\n")
    for encoding, charset in (("UTF-8", "utf-8"), ("latin1", "latin-1")):
        folder = f"{scratch}/{charset}"
        os.makedirs(folder)
        with open(f"{folder}/part.csv", "w", encoding=charset) as f:
            f.write(text)
        got = read_csv_table(spark, folder, PROJETOS, encoding=encoding)
        assert got.columns[: len(PROJETOS.fieldNames())] == PROJETOS.fieldNames()
        values = sorted((r.id_projeto, r.situacao, r.valor_total, r.nome_projeto, r.unidades_previstas)
                        for r in got.collect())
        assert values == [(1, "Concluído", Decimal("1234.50"), "Casa, Nova", 3), (2, None, None, "Ação", None)]


def test_csv_ingest_round_trip_of_the_project_table(spark, sf0001, scratch):
    projetos = read_table(spark, sf0001, "projetos")
    path = write_csv_table(projetos, f"{scratch}/projetos_csv")
    back = read_csv_table(spark, path, PROJETOS)
    tokens = ["", "NA", "N/A", "NULL", "null", "NaN", "None"]
    expected = projetos.select(*[F.when(F.col(c).isin(tokens), None).otherwise(F.col(c)).alias(c) if t == "string"
                                 else F.col(c) for c, t in projetos.dtypes])
    assert rows(back) == rows(expected)
    assert cleaning.clean_projects(back).count() == projetos.count()


def test_csv_ingest_keeps_line_breaks_inside_quoted_fields(spark, scratch):
    # Made-up export for the test: a project name spanning two lines and a doubled quote.
    folder = f"{scratch}/multi"
    os.makedirs(folder)
    with open(f"{folder}/part.csv", "w", encoding="utf-8") as f:
        f.write('id_projeto,nome_projeto\n1,"Residencial\nNorte"\n2,"Vila ""Nova"""\n3, Sul \n')
    got = sorted((r.id_projeto, r.nome_projeto) for r in read_csv_table(spark, folder, PROJETOS).collect())
    assert got == [(1, "Residencial\nNorte"), (2, 'Vila "Nova"'), (3, " Sul ")]


def write_exports(folder, encoding, projects_header="ID PROJETO, Situacao ,DT INICIO,dt_conclusao_real,valor_total,valor_repassado"):
    """Small CSV exports, made up for the test, with untidy headers and missing values."""
    os.makedirs(folder)
    texts = {
        "municipios": "UF,ID MUNICIPIO,nome_municipio\nSP,1,São Paulo\nNA,2,\n",
        "projetos": projects_header + "\n7,Concluído,2020-01-10,2021-01-01,100.00,150.00\n8,Em execução,2020-02-30,2021-01-01,100.00,null\n",
        "pagamentos": "id_pagamento,id_projeto,dt_pagamento,status_pagamento\n1,7,2020-01-09,Pago\n2,7,2020-01-10,\n,9,,Pago\n",
        "beneficiarios": "id_beneficiario,id_projeto,cpf,renda_mensal,faixa_renda\n1,7,123.456.789-00,1000.00,\"Faixa\n1\"\n2,N/A,123,,Faixa 2\n",
    }
    for name, text in texts.items():
        with open(f"{folder}/{name}.csv", "w", encoding=encoding, newline="") as file:
            file.write(text)


def test_csv_exports_are_cleaned(spark, scratch):
    write_exports(f"{scratch}/raw", "latin-1")
    report = {tuple(r)[:3]: r["quantidade"] for r in jobs.clean_portfolio(spark, f"{scratch}/raw", scratch, csv_encoding="latin1").collect()}
    assert len(report) == 20
    found = {key[0] + "." + key[2]: n for key, n in report.items() if n}
    assert found == {
        "projetos.flag_inconsistencia": 1,
        "projetos.flag_inconsistencia_valor": 1,
        "beneficiarios.flag_cpf_invalido": 1,
        "beneficiarios.flag_faixa_renda_inconsistente": 2,
        "pagamentos.flag_data_invalida": 1,
        "municipios.nome_municipio": 1,
        "municipios.uf": 1,
        "beneficiarios.id_projeto": 1,
        "beneficiarios.renda_mensal": 1,
        "pagamentos.id_pagamento": 1,
        "pagamentos.dt_pagamento": 1,
        "pagamentos.status_pagamento": 1,
    }
    names = {r["nome_municipio"] for r in read_table(spark, f"{scratch}/cleaned", "municipios").collect()}
    assert names == {"São Paulo", None}


def test_csv_export_without_a_rule_column_fails_early(spark, scratch):
    write_exports(f"{scratch}/raw", "utf-8", "id_projeto,situacao,dt_inicio,other,valor_total,valor_repassado")
    with pytest.raises(ValueError, match="dt_conclusao_real"):
        jobs.clean_portfolio(spark, f"{scratch}/raw", scratch, csv_encoding="UTF-8")


def test_catalogue_view_follows_its_table_in_other_sessions(spark, scratch):
    payments = [(1, 7, "Entrega", Decimal("10.00"), None, "Pago"), (2, 7, "Entrega", Decimal("30.00"), None, "Pendente")]
    payments = spark.createDataFrame(payments, PAGAMENTOS)
    empty = {name: spark.createDataFrame([], schema) for name, schema in RAW_SCHEMAS.items()}
    database = f"catalogue_{os.path.basename(scratch).replace('-', '_')}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/db'")
    view = f"{database}.vw_pagamentos_por_etapa"
    for _ in range(2):
        # The second time replaces all of the first.
        reports.publish_catalog(spark, Portfolio(**(empty | {"pagamentos": payments})), database)
        assert rows(spark.newSession().table(view)) == [("Entrega", 1, Decimal("10.00"), 10.0)]
    payments.write.mode("append").saveAsTable(f"{database}.pagamentos")
    assert rows(spark.newSession().table(view)) == [("Entrega", 2, Decimal("20.00"), 10.0)]
    payments.where("id_pagamento = 2").write.mode("overwrite").saveAsTable(f"{database}.pagamentos")
    assert rows(spark.newSession().table(view)) == []


def test_tax_ids_housed_by_different_projects(spark):
    # Made-up numbers; none is a valid tax id.
    current = [("012.345.678-00", 1), ("01234567800", 1), ("111.111.111-11", 1), ("999.888.777-00", 5), ("1234", 1), (None, 1)]
    older = [("０１２ 345 678 00", 2), ("111.111.111-11", 2), ("999.888.777-00", None), ("1234", 2), ("", 3), (None, 2)]
    registers = [spark.createDataFrame(r, "cpf string, id_projeto long") for r in (current, older)]
    assert rows(summaries.cpf_reuse(*registers)) == [("01234567800", 1, 2, 2), ("01234567800", 2, 2, 1)]
