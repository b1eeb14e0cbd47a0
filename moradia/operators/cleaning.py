"""Validation and correction rules of the portfolio tables.

Every rule is a narrow ``DataFrame -> DataFrame`` transformation made of
built-in expressions: no rule drops a row, rows with null keys are kept, and a
rule only adds or replaces columns. All rules of one table fuse into a single
projection, so cleaning a table is one pass over it inside whole-stage codegen.
Only the payment rule needs a join (with the project start dates).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moradia.functions.bands import declared_band, income_band
from moradia.functions.dates import to_date_column
from moradia.functions.masks import cpf_is_invalid
from moradia.operators.joins import (
    BROADCAST_ROW_LIMIT,
    SALT,
    hot_keys,
    is_bounded,
    project_start_dates,
    row_salt,
    salted_left_join,
)
from moradia.rules import (
    DATE_INVALID,
    DATE_MISSING,
    DATE_VALID,
    VALUE_CONSISTENT,
    VALUE_INCONSISTENT,
    CleaningRules,
)

DEFAULT_RULES = CleaningRules()


def require_columns(df: DataFrame, table: str, columns: Iterable[str]) -> None:
    """Fail early, naming the column, when a column a rule needs is absent."""
    for name in columns:
        if name not in df.columns:
            raise ValueError(f"table {table} lacks required column {name!r}")


def clean_dates(df: DataFrame, columns: Iterable[str] = DEFAULT_RULES.project_date_columns) -> DataFrame:
    """Parse the listed date columns in place; bad text becomes null.

    Columns absent from ``df`` are skipped; columns already typed as dates are
    kept as they are.
    """
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: to_date_column(df, c) for c in present})


def flag_status_conflict(projetos: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Add ``flag_inconsistencia``: a completion date on a project not completed.

    The status is compared exactly, and a null status counts as not completed.
    Never null.
    """
    require_columns(projetos, "projetos", ("situacao", "dt_conclusao_real"))
    done = to_date_column(projetos, "dt_conclusao_real")
    flag = done.isNotNull() & ~F.col("situacao").eqNullSafe(F.lit(rules.completed_status))
    return projetos.withColumn("flag_inconsistencia", flag)


def cap_transfers(projetos: DataFrame) -> DataFrame:
    """Label transfers above the contracted value and cap them at it.

    ``flag_inconsistencia_valor`` is ``Valor Inconsistente`` when both values
    are present and the transfer exceeds the total, and ``Valor Consistente``
    otherwise; ``valor_repassado`` is replaced in place. Skipped when either
    column is absent.
    """
    if not {"valor_repassado", "valor_total"} <= set(projetos.columns):
        return projetos
    over = F.coalesce(F.col("valor_repassado") > F.col("valor_total"), F.lit(False))
    return projetos.withColumns(
        {
            "flag_inconsistencia_valor": F.when(over, F.lit(VALUE_INCONSISTENT)).otherwise(
                F.lit(VALUE_CONSISTENT)
            ),
            "valor_repassado": F.when(over, F.col("valor_total")).otherwise(F.col("valor_repassado")),
        }
    )


def validate_cpf_mask(beneficiarios: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Add ``flag_cpf_invalido``: the tax id is null or does not fit the mask."""
    return beneficiarios.withColumn("flag_cpf_invalido", cpf_is_invalid("cpf", rules.cpf_pattern))


def derive_income_band(
    df: DataFrame,
    income: str = "renda_mensal",
    output: str = "faixa_calculada",
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Add ``output``: the band of ``income`` by the inclusive limits of ``rules``."""
    return df.withColumn(output, income_band(income, rules.band_limits, rules.band_labels))


def normalize_band_label(
    df: DataFrame,
    label: str = "faixa_renda",
    output: str = "faixa_normalizada",
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Add ``output``: the canonical band a free-text label names, or null."""
    return df.withColumn(output, declared_band(label, rules.band_label_substrings))


def reconcile_income_band(beneficiarios: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Replace the declared band by the income band and flag disagreements.

    ``flag_faixa_renda_inconsistente`` is false only when the normalised
    declared label and the income band are both present and equal.
    ``faixa_renda_original`` keeps the raw label; ``faixa_renda`` becomes the
    income band on every row (null when income is null).
    """
    declared = declared_band("faixa_renda", rules.band_label_substrings)
    derived = income_band("renda_mensal", rules.band_limits, rules.band_labels)
    return beneficiarios.withColumns(
        {
            "flag_faixa_renda_inconsistente": F.coalesce(declared != derived, F.lit(True)),
            "faixa_renda_original": F.col("faixa_renda"),
        }
    ).withColumn("faixa_renda", derived)


def flag_early_payments(
    pagamentos: DataFrame, projetos: DataFrame, broadcast_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Attach each payment's project start date and label early payments.

    Each payment row is matched to every project row with its id (null ids
    never match; a repeated project row repeats the payment; a payment without
    a match is kept once with a null ``dt_inicio``). ``flag_data_invalida`` is
    ``Data Inválida`` when both dates are present and the payment is earlier
    than the start, else ``Data Válida``; ``Data não informada`` on every row
    when the table has no payment-date column.

    While the project start dates have at most ``broadcast_rows`` rows they
    are broadcast, and the join runs inside each payment task with no
    shuffle. Beyond that the join shuffles, and since one project can hold a
    large share of all payments and null ids all share one hash, hot and null
    project ids are spread over several tasks (``salted_left_join``); hot
    ids are found with one pass over the payment-id column.
    """
    starts = project_start_dates(projetos)
    if is_bounded(starts, broadcast_rows):
        return attach_start_dates(pagamentos, F.broadcast(starts))
    return attach_start_dates(pagamentos, starts, hot_keys(pagamentos, "id_projeto"))


def attach_start_dates(pagamentos: DataFrame, starts: DataFrame, hot: list | None = None) -> DataFrame:
    """The early-payment rule given the ``(id_projeto, dt_inicio)`` rows of the projects.

    With ``hot`` (a list of hot project ids) the join is salted for them and
    for null ids. ``starts`` that are repeated per salt (``repeated_per_salt``)
    spread the payments of every project. Otherwise it is a plain left join.
    """
    if "dt_pagamento" in pagamentos.columns:
        payments = pagamentos.withColumn("dt_pagamento", to_date_column(pagamentos, "dt_pagamento"))
    else:
        payments = pagamentos
    if SALT in starts.columns:
        joined = payments.withColumn(SALT, row_salt(payments)).join(starts, on=["id_projeto", SALT], how="left")
    elif hot is None:
        joined = payments.join(starts, on="id_projeto", how="left")
    else:
        joined = salted_left_join(payments, starts, "id_projeto", hot)
    ordered = [c for c in pagamentos.columns] + ["dt_inicio"]
    joined = joined.select(*ordered)
    if "dt_pagamento" not in pagamentos.columns:
        return joined.withColumn("flag_data_invalida", F.lit(DATE_MISSING))
    early = F.coalesce(F.col("dt_pagamento") < F.col("dt_inicio"), F.lit(False))
    return joined.withColumn(
        "flag_data_invalida", F.when(early, F.lit(DATE_INVALID)).otherwise(F.lit(DATE_VALID))
    )


def clean_projects(projetos: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Cleaned projects: dates parsed first, then the status and transfer rules."""
    dated = clean_dates(projetos, rules.project_date_columns)
    return cap_transfers(flag_status_conflict(dated, rules))


def clean_payments(
    pagamentos: DataFrame, projetos: DataFrame, broadcast_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Cleaned payments: parsed date, project start date and early-payment label."""
    return flag_early_payments(pagamentos, projetos, broadcast_rows)


def clean_beneficiaries(beneficiarios: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Cleaned beneficiaries: tax-id flag, income band, raw label kept, mismatch flag."""
    return reconcile_income_band(validate_cpf_mask(beneficiarios, rules), rules)
