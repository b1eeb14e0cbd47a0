"""The command line runs the writing jobs and any named job."""

from moradia import cli
from moradia.plans import entrypoints
from moradia.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_list_names_every_job(capsys):
    assert cli.main(["list"]) == 0
    listed = {line.split(":")[0] for line in capsys.readouterr().out.splitlines()}
    assert {"state_overview", "project_risk", "portfolio_sql_reports"} <= listed


def test_run_writes_a_named_job(spark, sf0001, scratch):
    assert cli.main(["run", "payments_by_stage", "--raw", sf0001, "--out", f"{scratch}/stage"]) == 0
    assert rows(spark.read.parquet(f"{scratch}/stage")) == rows(entrypoints.payments_by_stage(spark, sf0001))


def test_refresh_then_export(spark, sf0001, scratch, capsys):
    assert cli.main(["refresh", "--raw", sf0001, "--out", scratch, "--as-of", "2026-05-01", "--run-id", "cli"]) == 0
    assert "Indicador D" in capsys.readouterr().out
    report = read_table(spark, f"{scratch}/indicators", "consolidated_report")
    assert rows(report) == rows(entrypoints.consolidated_report(spark, sf0001))
    assert cli.main(["export-csv", "--cleaned", f"{scratch}/cleaned", "--out", f"{scratch}/csv"]) == 0
    assert "projetos" in capsys.readouterr().out
