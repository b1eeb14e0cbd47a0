"""Named jobs over a portfolio folder.

Each function takes a Spark session and a folder holding the four raw tables
(``municipios``, ``projetos``, ``pagamentos``, ``beneficiarios`` as Parquet)
and returns the job's result as a DataFrame, with the documented defaults for
parameters (``as_of`` = ``rules.AS_OF_DEFAULT``, ``k`` = 10). Jobs that write
do so under a fresh folder of the shared work folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moradia.operators import cleaning
from moradia.operators.audit import audit_null_keys as _audit_null_keys
from moradia.operators.audit import payment_groups
from moradia.operators.audit import quality_report as _quality_report
from moradia.operators.joins import is_bounded, project_start_dates
from moradia.plans import forecast, indicators, money, people, reports, summaries, works
from moradia.rules import AS_OF_DEFAULT, BACKFILL_DEFAULT, FORECAST_DEFAULT, TOP_K_DEFAULT
from moradia.schemas import ATENDIMENTOS_ANTERIORES
from moradia.sources.tables import read_raw, read_table, table_path


class _Tables:
    """Raw tables of a folder, each read on first use only."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder, self._read = spark, folder, {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._read:
            self._read[name] = read_raw(self._spark, self._folder, name)
        return self._read[name]


def _cleaned_for_audit(spark: SparkSession, folder: str, by_day: bool):
    """The cleaned tables; payments come in groups if they must be shuffled to their projects."""
    raw = _Tables(spark, folder)
    starts = project_start_dates(raw.projetos)
    if is_bounded(starts):
        payments = cleaning.attach_start_dates(raw.pagamentos, F.broadcast(starts))
    else:
        payments = cleaning.attach_start_dates(payment_groups(raw.pagamentos, by_day), starts)
    return (
        raw.municipios,
        cleaning.clean_projects(raw.projetos),
        payments,
        cleaning.clean_beneficiaries(raw.beneficiarios),
    )


# ---------------------------------------------------------------- cleaning rules


def clean_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Projects with their three date columns parsed strictly."""
    return cleaning.clean_dates(read_raw(spark, folder, "projetos"))


def flag_status_conflict(spark: SparkSession, folder: str) -> DataFrame:
    """Projects with a completion date but a status other than completed."""
    projetos = cleaning.clean_dates(read_raw(spark, folder, "projetos"))
    return cleaning.flag_status_conflict(projetos).select(
        "id_projeto", "situacao", "dt_conclusao_real", "flag_inconsistencia"
    )


def cap_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers above the contracted value, labelled and capped."""
    return cleaning.cap_transfers(read_raw(spark, folder, "projetos")).select(
        "id_projeto", "valor_total", "valor_repassado", "flag_inconsistencia_valor"
    )


def validate_cpf_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Beneficiaries whose tax id does not fit the mask."""
    return cleaning.validate_cpf_mask(read_raw(spark, folder, "beneficiarios")).select(
        "id_beneficiario", "cpf", "flag_cpf_invalido"
    )


def derive_income_band(spark: SparkSession, folder: str) -> DataFrame:
    """Income band of each beneficiary from monthly income."""
    return cleaning.derive_income_band(read_raw(spark, folder, "beneficiarios")).select(
        "id_beneficiario", "renda_mensal", "faixa_calculada"
    )


def normalize_band_label(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical band named by each declared free-text band label."""
    return cleaning.normalize_band_label(read_raw(spark, folder, "beneficiarios")).select(
        "id_beneficiario", "faixa_renda", "faixa_normalizada"
    )


def reconcile_income_band(spark: SparkSession, folder: str) -> DataFrame:
    """Declared band replaced by the income band, disagreements flagged."""
    return cleaning.reconcile_income_band(read_raw(spark, folder, "beneficiarios")).select(
        "id_beneficiario", "renda_mensal", "faixa_renda_original", "faixa_renda", "flag_faixa_renda_inconsistente"
    )


def flag_early_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments labelled by whether they precede their project's start."""
    raw = _Tables(spark, folder)
    return cleaning.flag_early_payments(raw.pagamentos, raw.projetos).select(
        "id_pagamento", "id_projeto", "dt_pagamento", "dt_inicio", "flag_data_invalida"
    )


def clean_projects(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned project table."""
    return cleaning.clean_projects(read_raw(spark, folder, "projetos"))


def clean_payments(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned payment table."""
    raw = _Tables(spark, folder)
    return cleaning.clean_payments(raw.pagamentos, raw.projetos)


def clean_beneficiaries(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned beneficiary table."""
    return cleaning.clean_beneficiaries(read_raw(spark, folder, "beneficiarios"))


def audit_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per key column of each cleaned table."""
    return _audit_null_keys(*_cleaned_for_audit(spark, folder, by_day=False))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rule violations and key nulls of the cleaned tables."""
    return _quality_report(*_cleaned_for_audit(spark, folder, by_day=True))


def enrich_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned projects with municipality attributes, orphans kept."""
    raw = _Tables(spark, folder)
    return indicators.enrich_projects(cleaning.clean_projects(raw.projetos), raw.municipios)


# ---------------------------------------------------------------- reports


def state_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Projects, units and percent delivered per state."""
    raw = _Tables(spark, folder)
    return reports.state_overview(raw.projetos, raw.municipios)


def overdue_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Projects under way past their planned date."""
    raw = _Tables(spark, folder)
    return reports.overdue_projects(raw.projetos, raw.municipios, AS_OF_DEFAULT)


def underfunded_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Projects that received under half of their contracted value."""
    raw = _Tables(spark, folder)
    return reports.underfunded_projects(raw.projetos, raw.municipios)


def beneficiary_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Beneficiary head count, sex and band shares, mean income per programme."""
    raw = _Tables(spark, folder)
    return reports.beneficiary_profile(raw.beneficiarios, raw.projetos)


def payments_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Paid payments per construction stage."""
    return reports.payments_by_stage(read_raw(spark, folder, "pagamentos"))


def stage_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the paid-payments-by-stage view and returns its rows."""
    return reports.publish_stage_view(spark, f"parquet.`{table_path(folder, 'pagamentos')}`")


# ---------------------------------------------------------------- indicators


def _clean_projects_and_municipalities(spark: SparkSession, folder: str):
    raw = _Tables(spark, folder)
    return cleaning.clean_projects(raw.projetos), raw.municipios


def delivery_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator A per state."""
    return indicators.delivery_efficiency(*_clean_projects_and_municipalities(spark, folder))


def top_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator B: top ten municipalities by contracted value."""
    return indicators.top_municipalities(*_clean_projects_and_municipalities(spark, folder), TOP_K_DEFAULT)


def investment_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator B: the top ten's share of all contracted value."""
    return indicators.investment_concentration(*_clean_projects_and_municipalities(spark, folder), TOP_K_DEFAULT)


def modality_share(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator B: contracted value and share per modality."""
    projetos, _ = _clean_projects_and_municipalities(spark, folder)
    return indicators.modality_share(projetos)


def deficit_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator C per state."""
    return indicators.deficit_coverage(*_clean_projects_and_municipalities(spark, folder))


def project_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator D: risk class of active projects."""
    return indicators.project_risk(*_clean_projects_and_municipalities(spark, folder), AS_OF_DEFAULT)


def consolidated_report(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators A to D stacked into one report."""
    return indicators.build_report(*_clean_projects_and_municipalities(spark, folder), AS_OF_DEFAULT)


# ---------------------------------------------------------------- summaries


def risk_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Active projects and their value per state and risk class."""
    return summaries.risk_by_state(indicators.project_risk(*_clean_projects_and_municipalities(spark, folder), AS_OF_DEFAULT))


def overdue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Overdue projects under way per state."""
    raw = _Tables(spark, folder)
    return summaries.overdue_by_state(reports.overdue_projects(raw.projetos, raw.municipios, AS_OF_DEFAULT))


def early_payments_by_project(spark: SparkSession, folder: str) -> DataFrame:
    """Payments dated before their project's start, per project."""
    raw = _Tables(spark, folder)
    return summaries.early_payments_by_project(raw.pagamentos, raw.projetos)


def payments_by_stage_status(spark: SparkSession, folder: str) -> DataFrame:
    """All payments per stage and status."""
    return summaries.payments_by_stage_status(read_raw(spark, folder, "pagamentos"))


def beneficiary_checks_by_programme(spark: SparkSession, folder: str) -> DataFrame:
    """Beneficiary rows, invalid tax ids and band mismatches per programme."""
    raw = _Tables(spark, folder)
    return summaries.beneficiary_checks_by_programme(cleaning.clean_beneficiaries(raw.beneficiarios), raw.projetos)


def band_mismatch_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Declared against income-derived band, with counts."""
    return summaries.band_mismatch_matrix(read_raw(spark, folder, "beneficiarios"))


def state_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Overview, efficiency and deficit coverage side by side per state."""
    raw = _Tables(spark, folder)
    return summaries.state_scorecard(raw.projetos, raw.municipios)


def risk_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Risk classes recomputed for a list of reference dates."""
    projetos, municipios = _clean_projects_and_municipalities(spark, folder)
    return summaries.risk_backfill(projetos, municipios, BACKFILL_DEFAULT)


def transfer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Paid payments against the recorded transfer, per project row."""
    raw = _Tables(spark, folder)
    return summaries.transfer_reconciliation(raw.pagamentos, raw.projetos)


def monthly_paid_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Paid payments per month and stage."""
    return summaries.monthly_paid_by_stage(read_raw(spark, folder, "pagamentos"))


def beneficiaries_per_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Beneficiaries housed per delivered dwelling, per project row."""
    raw = _Tables(spark, folder)
    return summaries.beneficiaries_per_unit(raw.beneficiarios, raw.projetos)


def payment_delay_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Days from project start to paid payments, per stage."""
    raw = _Tables(spark, folder)
    return summaries.payment_delay_by_stage(raw.pagamentos, raw.projetos)


def municipality_risk_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Active contracted value by risk class against the deficit, per municipality."""
    projetos, municipios = _clean_projects_and_municipalities(spark, folder)
    risk = indicators.project_risk(projetos, municipios, AS_OF_DEFAULT, extra_columns=("id_municipio",))
    return summaries.municipality_risk_exposure(risk, municipios)


def stage_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Construction stages paid out of order, per project."""
    return summaries.stage_sequence_gaps(read_raw(spark, folder, "pagamentos"))


def transfer_gap_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded transfers against paid payments, per state."""
    raw = _Tables(spark, folder)
    return summaries.transfer_gap_by_state(raw.pagamentos, raw.projetos, raw.municipios)


def beneficiary_income_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Beneficiaries per state and income band, and how many match their project's band."""
    raw = _Tables(spark, folder)
    return summaries.beneficiary_income_by_state(raw.beneficiarios, raw.projetos, raw.municipios)


def delivery_lag_by_programme(spark: SparkSession, folder: str) -> DataFrame:
    """Completion lag of completed projects against plan, per programme."""
    return summaries.delivery_lag_by_programme(read_raw(spark, folder, "projetos"))


def project_payment_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly and cumulative paid amounts per project, against the contracted value."""
    raw = _Tables(spark, folder)
    return summaries.project_payment_curve(raw.pagamentos, raw.projetos)


def deficit_priority_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Municipalities ranked within their state by housing deficit still uncovered."""
    raw = _Tables(spark, folder)
    return summaries.deficit_priority_ranking(raw.projetos, raw.municipios)


def programme_cost_per_unit(spark: SparkSession, folder: str) -> DataFrame:
    """Contracted value per planned and delivered unit, per programme and dwelling type."""
    return summaries.programme_cost_per_unit(read_raw(spark, folder, "projetos"))


def cpf_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Tax ids of people housed by different projects, in the current and the older register."""
    older = read_table(spark, folder, "atendimentos_anteriores", ATENDIMENTOS_ANTERIORES)
    return summaries.cpf_reuse(read_raw(spark, folder, "beneficiarios"), older)


def paid_not_built(spark: SparkSession, folder: str) -> DataFrame:
    """Projects under way that received more money than their delivered dwellings account for."""
    return summaries.paid_not_built(enrich_projects(spark, folder))


def completion_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each programme's works finished by days since their start."""
    return summaries.completion_curve(read_raw(spark, folder, "projetos"), AS_OF_DEFAULT)


def portfolio_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio totals by state, programme, modality and status with all subtotals."""
    return summaries.portfolio_cube(enrich_projects(spark, folder))


def works_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Works started, finished and under way per state and month."""
    return summaries.works_timeline(enrich_projects(spark, folder), AS_OF_DEFAULT)


# ---------------------------------------------------------------- people


def near_tax_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Tax ids of both registers that are one typing slip apart."""
    older = read_table(spark, folder, "atendimentos_anteriores", ATENDIMENTOS_ANTERIORES)
    return people.near_tax_ids(read_raw(spark, folder, "beneficiarios"), older)


def open_beneficiary_data(spark: SparkSession, folder: str) -> DataFrame:
    """People housed by area, programme and income band, in groups of ten or more."""
    raw = _Tables(spark, folder)
    return people.open_beneficiary_data(raw.beneficiarios, raw.projetos, raw.municipios)


# ---------------------------------------------------------------- money


def payment_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Paid payments far from what is usual for their stage and project size."""
    raw = _Tables(spark, folder)
    return money.payment_outliers(raw.pagamentos, raw.projetos)


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Paid payments drawn at every ten million reais paid."""
    return money.audit_sample(read_raw(spark, folder, "pagamentos"))


def completion_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Works to finish in each state with a fifth of what all of them would cost."""
    return money.completion_budget(enrich_projects(spark, folder))


def payment_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Money to be paid per programme and month of 2025, beside what was paid."""
    raw = _Tables(spark, folder)
    return forecast.payment_forecast(raw.pagamentos, raw.projetos, FORECAST_DEFAULT)


# ---------------------------------------------------------------- works


def stage_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Common orders in which projects' stages are first paid."""
    raw = _Tables(spark, folder)
    return works.stage_patterns(raw.pagamentos, raw.projetos, AS_OF_DEFAULT)


def delay_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Pace of completion by programme, state and size, each with the others held equal."""
    return works.delay_drivers(enrich_projects(spark, folder), AS_OF_DEFAULT)
