"""Batch jobs that read and write layers of the portfolio.

Layout of an output folder::

    <out>/cleaned/{municipios,projetos,pagamentos,beneficiarios}.parquet
    <out>/cleaned/quality_report.parquet
    <out>/cleaned/_manifest.parquet
    <out>/indicators/{delivery_efficiency,...,project_risk}.parquet
    <out>/indicators/consolidated_report.parquet
    <out>/indicators/_manifest.parquet

Every table is written with ``overwrite`` through Spark's commit protocol, so
lost executors only cause retried tasks. A layer's manifest is rewritten as
``started`` before its tables and as ``complete`` after the last one; readers
accept only a complete layer, and a layer from another run is never read when
a run id is expected. Rerunning a job, also after a stop part-way, rewrites
the same tables from the same inputs and so gives the same rows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moradia.operators import cleaning
from moradia.operators.audit import TABLE_ORDER as AUDIT_TABLE_ORDER
from moradia.operators.audit import count_entries
from moradia.plans import indicators, reports
from moradia.rules import AS_OF_DEFAULT, STAGE_VIEW_NAME, TOP_K_DEFAULT
from moradia.schemas import RAW_SCHEMAS, REQUIRED_COLUMNS
from moradia.session import new_run_dir
from moradia.sources.csv import normalize_headers, read_csv_table, write_csv_table
from moradia.sources.tables import Portfolio, load_portfolio, path_exists, read_table, table_path, write_table

CLEANED = "cleaned"
INDICATORS = "indicators"
MANIFEST = "_manifest"
INDICATOR_TABLES = (
    "delivery_efficiency",
    "top_municipalities",
    "modality_share",
    "investment_concentration",
    "deficit_coverage",
    "project_risk",
)
QUALITY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("tabela", T.StringType()),
        T.StructField("regra", T.StringType()),
        T.StructField("coluna", T.StringType()),
        T.StructField("quantidade", T.LongType()),
    ]
)
_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("as_of", T.DateType()),
    ]
)


# Independent writes submitted at once; Spark schedules their tasks side by side.
MAX_CONCURRENT_WRITES = 4


def run_concurrently(actions: dict[str, Callable[[], object]], workers: int = MAX_CONCURRENT_WRITES) -> dict:
    """Run independent Spark actions from separate driver threads; returns their results.

    Each action is its own Spark job; submitting them together lets the
    scheduler fill the cluster with the tasks of all of them instead of
    waiting for the slowest stage of each in turn. The first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(actions)))) as pool:
        futures = {name: pool.submit(action) for name, action in actions.items()}
        return {name: future.result() for name, future in futures.items()}


# ---------------------------------------------------------------- raw input


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Tidy column names and convert declared columns by name to their types.

    Values that do not convert become null; undeclared columns pass through
    after the declared ones, and declared columns absent from ``df`` stay
    absent (rules that need them fail, the others skip them).
    """
    tidy = normalize_headers(df)
    types = {f.name: f.dataType for f in schema.fields}
    declared = [
        (F.col(f"`{c}`") if tidy.schema[c].dataType == types[c] else F.col(f"`{c}`").try_cast(types[c])).alias(c)
        for c in schema.fieldNames()
        if c in tidy.columns
    ]
    extra = [F.col(f"`{c}`") for c in tidy.columns if c not in types]
    return tidy.select(*declared, *extra)


def read_raw_portfolio(spark: SparkSession, folder: str, csv_encoding: str | None = None) -> Portfolio:
    """The four raw tables with tidy names and declared types; fails on a missing rule column.

    They are Parquet or, with ``csv_encoding``, CSV text in that encoding: a
    file or folder ``<name>.csv``, or a folder ``<name>`` as the export writes.
    """
    if csv_encoding:
        tables = {}
        for name, schema in RAW_SCHEMAS.items():
            path = f"{folder.rstrip('/')}/{name}"
            path = f"{path}.csv" if path_exists(spark, f"{path}.csv") else path
            tables[name] = read_csv_table(spark, path, schema, csv_encoding, fill_missing=False)
    else:
        tables = {name: conform(read_table(spark, folder, name), schema) for name, schema in RAW_SCHEMAS.items()}
    for name, columns in REQUIRED_COLUMNS.items():
        cleaning.require_columns(tables[name], name, columns)
    return Portfolio(**tables)


# ---------------------------------------------------------------- manifests


def _write_manifest(spark: SparkSession, layer: str, run_id: str, state: str, as_of: dt.date | None) -> None:
    row = spark.createDataFrame([(run_id, state, as_of)], _MANIFEST_SCHEMA)
    write_table(row.coalesce(1), layer, MANIFEST)


def layer_run(spark: SparkSession, layer: str) -> str | None:
    """Run id of the complete layer in ``layer``, or None if it is absent or unfinished."""
    found = _complete_manifest(spark, layer)
    return found["run_id"] if found else None


def _complete_manifest(spark: SparkSession, layer: str) -> Row | None:
    """The manifest of a complete layer; one that a stop left without rows counts as unfinished."""
    if not path_exists(spark, table_path(layer, MANIFEST)):
        return None
    rows = read_table(spark, layer, MANIFEST, _MANIFEST_SCHEMA).collect()
    return rows[0] if len(rows) == 1 and rows[0]["state"] == "complete" else None


def _require_layer(spark: SparkSession, layer: str, run_id: str | None) -> None:
    found = layer_run(spark, layer)
    if found is None:
        raise RuntimeError(f"no complete layer in {layer}")
    if run_id is not None and found != run_id:
        raise RuntimeError(f"layer in {layer} comes from run {found}, not {run_id}")


# ---------------------------------------------------------------- cleaning


def cleaned_tables(raw: Portfolio) -> dict[str, DataFrame]:
    """The cleaned form of each raw table: municipalities unchanged, the others by their rules."""
    return {
        "municipios": raw.municipios,
        "projetos": cleaning.clean_projects(raw.projetos),
        "pagamentos": cleaning.clean_payments(raw.pagamentos, raw.projetos),
        "beneficiarios": cleaning.clean_beneficiaries(raw.beneficiarios),
    }


def clean_portfolio(
    spark: SparkSession,
    raw_folder: str,
    out_folder: str,
    run_id: str | None = None,
    names: Sequence[str] = AUDIT_TABLE_ORDER,
    csv_encoding: str | None = None,
) -> DataFrame:
    """Validate and correct the raw tables ``names`` (all four by default) and write the cleaned layer.

    Municipalities are written unchanged, the other tables as their cleaning
    rules produce them; no row is dropped. The quality report's counts are
    observed during those writes and written with them. The raw tables are
    Parquet, or CSV text if ``csv_encoding`` is given. Returns the quality
    report.
    """
    run_id = run_id or uuid.uuid4().hex
    raw = read_raw_portfolio(spark, raw_folder, csv_encoding)
    layer = f"{out_folder.rstrip('/')}/{CLEANED}"
    _write_manifest(spark, layer, run_id, "started", None)
    cleaned = {name: df for name, df in cleaned_tables(raw).items() if name in names}
    # The quality counts are observed while each table is written: one pass
    # over the data, counted from the write's successful tasks only.
    entries = {name: count_entries(df, name) for name, df in cleaned.items()}
    observations = {name: Observation(f"quality_{name}_{uuid.uuid4().hex}") for name in cleaned}

    def write(name: str) -> None:
        measured = [(f"c{i}", count) for i, (_, _, count) in enumerate(entries[name]) if count is not None]
        df = cleaned[name]
        if measured:
            df = df.observe(observations[name], *(count.alias(alias) for alias, count in measured))
        write_table(df, layer, name)

    run_concurrently({name: (lambda name=name: write(name)) for name in cleaned})
    rows = []
    for name in (name for name in AUDIT_TABLE_ORDER if name in cleaned):
        metrics = observations[name].get if any(c is not None for _, _, c in entries[name]) else {}
        for i, (rule, column, count) in enumerate(entries[name]):
            rows.append((name, rule, column, 0 if count is None else int(metrics[f"c{i}"])))
    report = spark.createDataFrame(rows, QUALITY_REPORT_SCHEMA)
    write_table(report.coalesce(1), layer, "quality_report")
    _write_manifest(spark, layer, run_id, "complete", None)
    return read_table(spark, layer, "quality_report")


def csv_export(spark: SparkSession, cleaned_folder: str, out_folder: str) -> DataFrame:
    """Write the four tables of a complete cleaned layer as UTF-8 CSV folders and count the rows written."""
    _require_layer(spark, cleaned_folder, None)
    return export_tables(spark, {name: read_table(spark, cleaned_folder, name) for name in Portfolio._fields}, out_folder)


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], out_folder: str) -> DataFrame:
    """Write each table as a UTF-8 CSV folder of its name, replacing earlier output.

    Returns one row per table (``tabela``, ``linhas``); each count is observed
    while the export runs, so the data is not read a second time.
    """

    def export(name: str) -> int:
        observation = Observation(f"rows_{name}_{uuid.uuid4().hex}")
        df = tables[name].observe(observation, F.count(F.lit(1)).alias("rows"))
        write_csv_table(df, f"{out_folder.rstrip('/')}/{name}")
        return int(observation.get["rows"])

    written = run_concurrently({name: (lambda name=name: export(name)) for name in tables})
    counts = [(name, written[name]) for name in tables]
    schema = T.StructType([T.StructField("tabela", T.StringType()), T.StructField("linhas", T.LongType())])
    return spark.createDataFrame(counts, schema)


# ---------------------------------------------------------------- indicators


def build_indicators(
    spark: SparkSession,
    cleaned_folder: str,
    out_folder: str,
    as_of: dt.date = AS_OF_DEFAULT,
    k: int = TOP_K_DEFAULT,
    run_id: str | None = None,
    expected_cleaning_run: str | None = None,
) -> DataFrame:
    """Compute the six indicator tables and the consolidated report from a cleaned layer.

    Only a complete cleaned layer is read (and only the one of
    ``expected_cleaning_run`` when given). ``as_of`` is fixed once for the
    whole run. The report is stacked from the indicator tables as written.
    Returns the consolidated report.
    """
    _require_layer(spark, cleaned_folder, expected_cleaning_run)
    run_id = run_id or uuid.uuid4().hex
    projetos = read_table(spark, cleaned_folder, "projetos")
    municipios = read_table(spark, cleaned_folder, "municipios")
    layer = f"{out_folder.rstrip('/')}/{INDICATORS}"
    _write_manifest(spark, layer, run_id, "started", as_of)
    parts = {
        "delivery_efficiency": indicators.delivery_efficiency(projetos, municipios),
        "top_municipalities": indicators.top_municipalities(projetos, municipios, k),
        "modality_share": indicators.modality_share(projetos),
        "investment_concentration": indicators.investment_concentration(projetos, municipios, k),
        "deficit_coverage": indicators.deficit_coverage(projetos, municipios),
        "project_risk": indicators.project_risk(projetos, municipios, as_of),
    }
    # Per-state and top-k results are a few dozen rows: one file is enough.
    run_concurrently(
        {
            name: (lambda df=df, name=name: write_table(df if name == "project_risk" else df.coalesce(1), layer, name))
            for name, df in parts.items()
        }
    )
    written = {name: read_table(spark, layer, name) for name in parts}
    report = indicators.consolidated_report(
        written["delivery_efficiency"],
        written["top_municipalities"],
        written["modality_share"],
        written["deficit_coverage"],
        written["project_risk"],
    )
    write_table(report, layer, "consolidated_report")
    _write_manifest(spark, layer, run_id, "complete", as_of)
    return read_table(spark, layer, "consolidated_report")


def refresh_portfolio(
    spark: SparkSession,
    raw_folder: str,
    out_folder: str,
    as_of: dt.date = AS_OF_DEFAULT,
    run_id: str | None = None,
    csv_encoding: str | None = None,
) -> DataFrame:
    """Cleaning then indicators, from raw tables to the consolidated report.

    Restartable: called again with the same ``run_id`` after a stop, a layer
    already completed by that run is kept and the rest is rebuilt, as are
    indicators of another ``as_of``, so the result equals that of an
    uninterrupted run. The indicators read only the cleaned layer completed by
    this run. With ``csv_encoding`` the raw tables are CSV text.
    """
    run_id = run_id or uuid.uuid4().hex
    out = out_folder.rstrip("/")
    cleaned_layer = f"{out}/{CLEANED}"
    if layer_run(spark, cleaned_layer) != run_id:
        clean_portfolio(spark, raw_folder, out, run_id, csv_encoding=csv_encoding)
    indicator_layer = f"{out}/{INDICATORS}"
    built = _complete_manifest(spark, indicator_layer)
    if not built or (built["run_id"], built["as_of"]) != (run_id, as_of):
        build_indicators(spark, cleaned_layer, out, as_of, run_id=run_id, expected_cleaning_run=run_id)
    return read_table(spark, indicator_layer, "consolidated_report")


# ---------------------------------------------------------------- SQL workload

PORTFOLIO_REPORTS = ("state_overview", "overdue_projects", "underfunded_projects", "beneficiary_profile")


def portfolio_sql_reports(spark: SparkSession, raw: Portfolio, as_of: dt.date = AS_OF_DEFAULT) -> DataFrame:
    """Register the tables, the four portfolio reports and the stage view for SQL users.

    The raw tables become temporary views under their own names, each report
    a view under its job name, and the paid-payments-by-stage result the view
    ``vw_pagamentos_por_etapa``. Returns all rows of the reports and of the
    stage view: ``relatorio`` names the view and ``linha`` is its row as JSON.
    """
    for name, df in raw._asdict().items():
        df.createOrReplaceTempView(name)
    views = {
        "state_overview": reports.state_overview(spark.table("projetos"), spark.table("municipios")),
        "overdue_projects": reports.overdue_projects(spark.table("projetos"), spark.table("municipios"), as_of),
        "underfunded_projects": reports.underfunded_projects(spark.table("projetos"), spark.table("municipios")),
        "beneficiary_profile": reports.beneficiary_profile(spark.table("beneficiarios"), spark.table("projetos")),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    reports.publish_stage_view(spark, "pagamentos")
    rows = "SELECT '{0}' AS relatorio, to_json(struct(*), map('ignoreNullFields', 'false')) AS linha FROM {0}"
    sql = " UNION ALL ".join(rows.format(name) for name in (*PORTFOLIO_REPORTS, STAGE_VIEW_NAME))
    return spark.sql(sql)


# ---------------------------------------------------------------- named jobs over a folder


def clean_portfolio_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaning job from ``folder`` into a fresh run folder; returns the quality report."""
    return clean_portfolio(spark, folder, new_run_dir(spark, "clean_portfolio"))


def csv_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Tables of ``folder`` cleaned and written straight to CSV in a fresh run folder; rows per table."""
    return export_tables(spark, cleaned_tables(read_raw_portfolio(spark, folder)), new_run_dir(spark, "csv_export"))


def build_indicators_job(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators from the cleaned projects and municipalities of ``folder``, all in a fresh run folder."""
    out = new_run_dir(spark, "build_indicators")
    run_id = uuid.uuid4().hex
    clean_portfolio(spark, folder, out, run_id, names=("municipios", "projetos"))
    return build_indicators(spark, f"{out}/{CLEANED}", out, AS_OF_DEFAULT, expected_cleaning_run=run_id)


def refresh_portfolio_job(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of ``folder`` into a fresh run folder; returns the consolidated report."""
    return refresh_portfolio(spark, folder, new_run_dir(spark, "refresh_portfolio"), AS_OF_DEFAULT)


def publish_catalog_job(spark: SparkSession, folder: str) -> DataFrame:
    """The tables of ``folder`` in a catalogue database of this run; its stage view as another session reads it."""
    location = new_run_dir(spark, "publish_catalog")
    database = f"carteira_{location.rsplit('/', 1)[1]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    reports.publish_catalog(spark, load_portfolio(spark, folder), database)
    return spark.newSession().table(f"{database}.{STAGE_VIEW_NAME}")


def portfolio_sql_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL workload over the raw tables of ``folder``."""
    return portfolio_sql_reports(spark, read_raw_portfolio(spark, folder))

