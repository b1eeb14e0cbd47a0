"""Laws the jobs must keep on the real tables, whatever the partitioning."""

from pyspark.sql import functions as F

from moradia.operators import cleaning
from moradia.plans import entrypoints, indicators, summaries
from moradia.sources.tables import load_portfolio


def test_cleaning_keeps_every_row_and_caps_transfers(spark, sf001):
    raw = load_portfolio(spark, sf001)
    clean = cleaning.clean_projects(raw.projetos)
    assert clean.count() == raw.projetos.count()
    assert clean.where(F.col("valor_repassado") > F.col("valor_total")).count() == 0
    assert cleaning.clean_beneficiaries(raw.beneficiarios).count() == raw.beneficiarios.count()


def test_shares_and_deficits_add_up(spark, sf001):
    raw = load_portfolio(spark, sf001)
    clean = cleaning.clean_projects(raw.projetos)
    no_null_modality = clean.where(F.col("modalidade").isNotNull())
    total = indicators.modality_share(no_null_modality).agg(F.sum("percentual")).first()[0]
    assert abs(total - 100.0) < 1e-9
    deficits = indicators.deficit_coverage(clean, raw.municipios).agg(F.sum("deficit_habitacional")).first()[0]
    expected = raw.municipios.where(F.col("uf").isNotNull()).agg(F.sum("deficit_habitacional")).first()[0]
    assert deficits == expected


def test_quality_report_agrees_with_its_parts(spark, sf001):
    report = {(r.tabela, r.regra, r.coluna): r.quantidade for r in entrypoints.quality_report(spark, sf001).collect()}
    audit = {(r.tabela, r.coluna): r.quantidade for r in entrypoints.audit_null_keys(spark, sf001).collect()}
    assert len(report) == 20 and len(audit) == 15
    assert all(report[(t, "nulos", c)] == n for (t, c), n in audit.items())
    early = entrypoints.early_payments_by_project(spark, sf001).agg(F.sum("pagamentos_antecipados")).first()[0]
    assert early == report[("pagamentos", "regra", "flag_data_invalida")]


def test_band_matrix_adds_up(spark, sf001):
    raw = load_portfolio(spark, sf001)
    matrix = summaries.band_mismatch_matrix(raw.beneficiarios)
    assert matrix.agg(F.sum("beneficiarios")).first()[0] == raw.beneficiarios.count()
    agree = matrix.where(F.col("faixa_declarada") == F.col("faixa_calculada")).agg(F.sum("beneficiarios")).first()[0]
    flagged = cleaning.clean_beneficiaries(raw.beneficiarios).where(~F.col("flag_faixa_renda_inconsistente")).count()
    assert agree == flagged


def test_backfill_counts_every_active_project_on_each_date(spark, sf001):
    backfill = entrypoints.risk_backfill(spark, sf001)
    risk_rows = entrypoints.project_risk(spark, sf001).count()
    per_date = sorted((r[0], r[1], r[2]) for r in backfill.groupBy("as_of").agg(F.sum("projetos"), F.sum("atrasados")).collect())
    assert all(n == risk_rows for _, n, _ in per_date)
    late = [a for _, _, a in per_date]
    assert late == sorted(late)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = load_portfolio(spark, sf001)
    first = sorted(map(tuple, indicators.build_report(cleaning.clean_projects(raw.projetos), raw.municipios,
                                                      entrypoints.AS_OF_DEFAULT).collect()), key=repr)
    shuffled = cleaning.clean_projects(raw.projetos.repartition(13))
    second = sorted(map(tuple, indicators.build_report(shuffled, raw.municipios.repartition(3),
                                                       entrypoints.AS_OF_DEFAULT).collect()), key=repr)
    assert first == second
