"""Table-level operators: cleaning rules, audits and joins."""

from moradia.operators.audit import audit_null_keys, quality_report
from moradia.operators.cleaning import (
    cap_transfers,
    clean_beneficiaries,
    clean_dates,
    clean_payments,
    clean_projects,
    derive_income_band,
    flag_early_payments,
    flag_status_conflict,
    normalize_band_label,
    reconcile_income_band,
    require_columns,
    validate_cpf_mask,
)
from moradia.operators.joins import broadcast_if_bounded, project_start_dates, with_municipality

__all__ = [
    "audit_null_keys",
    "broadcast_if_bounded",
    "cap_transfers",
    "clean_beneficiaries",
    "clean_dates",
    "clean_payments",
    "clean_projects",
    "derive_income_band",
    "flag_early_payments",
    "flag_status_conflict",
    "normalize_band_label",
    "project_start_dates",
    "quality_report",
    "reconcile_income_band",
    "require_columns",
    "validate_cpf_mask",
    "with_municipality",
]
