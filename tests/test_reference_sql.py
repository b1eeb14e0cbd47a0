"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from moradia.plans import entrypoints, jobs, keys, labels, reference_sql, reference_sql_names
from moradia.streaming import streams
from tests.compare import diff_rows, duckdb_rows

# Jobs whose function is not the entry function of the same name, with the SQL of what they return.
JOBS = {
    "clean_portfolio": (jobs.clean_portfolio_job, "quality_report"),
    "csv_export": (jobs.csv_export_job, "csv_export"),
    "build_indicators": (jobs.build_indicators_job, "consolidated_report"),
    "refresh_portfolio": (jobs.refresh_portfolio_job, "consolidated_report"),
    "enforce_keys": (keys.enforce_keys_job, "enforce_keys"),
    "standardize_labels": (labels.standardize_labels_job, "standardize_labels"),
    "stream_clean_payments": (streams.stream_clean_payments_job, "clean_payments"),
    "stream_payments_by_stage": (streams.stream_payments_by_stage_job, "payments_by_stage"),
    "stream_unique_payments": (streams.stream_unique_payments_job, "stream_unique_payments"),
    "stream_beneficiary_checks": (streams.stream_beneficiary_checks_job, "clean_beneficiaries"),
}
PLAIN = [n for n in reference_sql_names() if hasattr(entrypoints, n)]


def check(spark, folder, job, sql_name):
    df = job(spark, folder)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(folder, reference_sql(sql_name))
    assert df.columns == cols
    assert diff_rows(rows, expected) == []


@pytest.mark.parametrize("name", PLAIN)
def test_job_matches_reference_sql(spark, sf001, name):
    check(spark, sf001, getattr(entrypoints, name), name)


@pytest.mark.parametrize("name", PLAIN)
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    check(spark, odd, getattr(entrypoints, name), name)


@pytest.mark.parametrize("name", ["enforce_keys", "standardize_labels"])
def test_key_and_label_jobs_match_reference_sql_on_odd_rows(spark, odd, name):
    check(spark, odd, *JOBS[name])
