"""Business constants of the housing-portfolio rules.

The labels are data contracts: they are compared byte for byte with the
values found in the tables (composed Unicode accents, exact case), so they
are spelled here exactly as the source systems write them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

# Project status labels.
STATUS_COMPLETED = "Concluído"
STATUS_UNDER_WAY = "Em execução"
STATUS_CONTRACTED = "Contratado"
STATUS_CANCELLED = "Cancelado"
STATUS_UNDER_REVIEW = "Em análise"

# Construction stages of a project, in the order works proceed.
STAGE_ORDER = ("Início de Obra", "Fundação", "Estrutura", "Cobertura", "Acabamento", "Entrega")

# Payment status that counts as settled.
PAYMENT_PAID = "Pago"

# Labels written by the transfer-cap rule.
VALUE_INCONSISTENT = "Valor Inconsistente"
VALUE_CONSISTENT = "Valor Consistente"

# Labels written by the early-payment rule.
DATE_INVALID = "Data Inválida"
DATE_VALID = "Data Válida"
DATE_MISSING = "Data não informada"

# Canonical income bands and their inclusive upper limits (monthly income, reais).
BAND_LABELS = ("Faixa 1", "Faixa 2", "Faixa 3")
BAND_LIMITS = (Decimal("2640"), Decimal("4400"))

# Free-text band labels: substrings of the lower-cased label, tested in this
# order; the first band with a matching substring wins.
BAND_LABEL_SUBSTRINGS = (
    ("Faixa 1", ("faixa 1", "até r$ 2.640", "ate r$ 2.640")),
    ("Faixa 2", ("faixa 2", "2.641", "4.400")),
    ("Faixa 3", ("faixa 3", "4.401")),
)

# Risk classes and thresholds of the active-project risk rule.
RISK_HIGH = "Alto"
RISK_MEDIUM = "Médio"
RISK_LOW = "Baixo"
RISK_LOW_TRANSFER_SHARE = Decimal("0.5")
RISK_LARGE_VALUE = Decimal("10000000")
ACTIVE_STATUSES = (STATUS_UNDER_WAY, STATUS_CONTRACTED)

# Statuses left out of the underfunded-projects report.
UNDERFUNDED_EXCLUDED = (STATUS_CANCELLED, STATUS_UNDER_REVIEW)
UNDERFUNDED_PERCENT = 50

# Section tags of the consolidated report.
SECTION_EFFICIENCY = "Indicador A"
SECTION_TOP_MUNICIPALITIES = "Indicador B - Top 10 Municípios"
SECTION_MODALITY = "Indicador B - Modalidade"
SECTION_DEFICIT = "Indicador C"
SECTION_RISK = "Indicador D"

# Label of the investment-concentration row.
CONCENTRATION_LABEL = "Percentual do valor total concentrado nos 10 municípios com maior investimento"
TOP_K_DEFAULT = 10

# Name under which the paid-payments-by-stage result is published for SQL users.
STAGE_VIEW_NAME = "vw_pagamentos_por_etapa"

# Tax-id mask ddd.ddd.ddd-dd, any Unicode decimal digit, surrounding Unicode
# white space ignored (Java regex; \A and \z anchor the whole text).
CPF_MASK_PATTERN = r"(?U)\A[\s\x1c-\x1f]*\d{3}\.\d{3}\.\d{3}-\d{2}[\s\x1c-\x1f]*\z"

# A raw date is yyyy-M-d: four-digit year from 0001 on, one- or two-digit month and day.
DATE_TEXT_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
DATE_FORMAT = "yyyy-M-d"

# Reference date used when a caller gives none; results that depend on
# "today" take an explicit date so that reruns agree.
AS_OF_DEFAULT = dt.date(2026, 5, 1)

# Reference dates of the default risk backfill: the first day of each year.
BACKFILL_DEFAULT = tuple(dt.date(year, 1, 1) for year in range(2018, 2027))

# First month of the default payment forecast.
FORECAST_DEFAULT = dt.date(2025, 1, 1)


@dataclass(frozen=True)
class CleaningRules:
    """Parameters of the cleaning job; the defaults are the portfolio's rules."""

    completed_status: str = STATUS_COMPLETED
    band_limits: tuple = BAND_LIMITS
    band_labels: tuple = BAND_LABELS
    band_label_substrings: tuple = BAND_LABEL_SUBSTRINGS
    cpf_pattern: str = CPF_MASK_PATTERN
    project_date_columns: tuple = ("dt_inicio", "dt_conclusao_prevista", "dt_conclusao_real")
    payment_date_columns: tuple = ("dt_pagamento",)


@dataclass(frozen=True)
class RiskRules:
    """Parameters of the active-project risk classification."""

    active_statuses: tuple = ACTIVE_STATUSES
    low_transfer_share: Decimal = RISK_LOW_TRANSFER_SHARE
    large_value: Decimal = RISK_LARGE_VALUE
    labels: tuple = field(default=(RISK_HIGH, RISK_MEDIUM, RISK_LOW))
