"""Data-quality counts over the cleaned tables.

Each table is scanned once: every count of a table (rule violations and nulls
per key column) is one conditional aggregate of the same ``agg``, computed
partially in each task and merged from one row per task. The counts are then
turned into rows with ``stack``. Payments may come as groups of rows that the
counts cannot tell apart (``payment_groups``), so that groups and not single
payments are joined to projects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moradia.functions.dates import to_date_column
from moradia.rules import DATE_INVALID, VALUE_INCONSISTENT
from moradia.schemas import AUDITED_KEYS

RULE = "regra"
NULLS = "nulos"

# Rule-violation counts of the quality report: table, flag column, condition.
RULE_COUNTS = (
    ("projetos", "flag_inconsistencia", lambda: F.col("flag_inconsistencia")),
    ("projetos", "flag_inconsistencia_valor", lambda: F.col("flag_inconsistencia_valor") == VALUE_INCONSISTENT),
    ("beneficiarios", "flag_cpf_invalido", lambda: F.col("flag_cpf_invalido")),
    ("beneficiarios", "flag_faixa_renda_inconsistente", lambda: F.col("flag_faixa_renda_inconsistente")),
    ("pagamentos", "flag_data_invalida", lambda: F.col("flag_data_invalida") == DATE_INVALID),
)

TABLE_ORDER = ("municipios", "projetos", "beneficiarios", "pagamentos")


# Number of rows that a row of a grouped table stands for.
GROUP_ROWS = "linhas_do_grupo"


def payment_groups(pagamentos: DataFrame, by_day: bool) -> DataFrame:
    """Payments grouped by all that the audits test, with the number of each group in GROUP_ROWS.

    Early payments are told by their day; without ``by_day`` a group only
    knows whether its payments have a valid date, which leaves few per project.
    """
    day = to_date_column(pagamentos, "dt_pagamento")
    some_day = F.to_date(F.lit("2000-01-01"))
    return pagamentos.groupBy(
        "id_projeto",
        (day if by_day else F.when(day.isNotNull(), some_day)).alias("dt_pagamento"),
        F.when(F.col("id_pagamento").isNotNull(), F.lit(0)).alias("id_pagamento"),
        F.when(F.col("status_pagamento").isNotNull(), F.lit("")).alias("status_pagamento"),
    ).agg(F.count(F.lit(1)).alias(GROUP_ROWS))


def count_entries(df: DataFrame, table: str, with_rules: bool = True) -> list[tuple[str, str, Column | None]]:
    """The counts the quality report takes from ``table``: (regra, coluna, aggregate).

    The aggregate is None for a column absent from ``df``, which counts 0.
    """

    def rows_with(condition: Column) -> Column:
        if GROUP_ROWS not in df.columns:
            return F.count_if(condition)
        return F.coalesce(F.sum(F.when(condition, F.col(GROUP_ROWS))), F.lit(0))

    entries: list[tuple[str, str, Column | None]] = []
    if with_rules:
        for rule_table, column, condition in RULE_COUNTS:
            if rule_table == table:
                entries.append((RULE, column, rows_with(condition()) if column in df.columns else None))
    for column in AUDITED_KEYS[table]:
        entries.append((NULLS, column, rows_with(F.col(column).isNull()) if column in df.columns else None))
    return entries


def _table_counts(df: DataFrame, table: str, with_rules: bool) -> DataFrame:
    """One pass over ``df``: the requested counts as rows (tabela, regra, coluna, quantidade)."""
    entries = count_entries(df, table, with_rules)
    zero = F.lit(0).cast("bigint")
    counts = df.agg(*((zero if count is None else count).alias(f"c{i}") for i, (_, _, count) in enumerate(entries)))
    args: list[Column] = []
    for i, (rule, column, _) in enumerate(entries):
        args += [F.lit(table), F.lit(rule), F.lit(column), F.col(f"c{i}").cast("bigint")]
    return counts.select(F.stack(F.lit(len(entries)), *args).alias("tabela", "regra", "coluna", "quantidade"))


def quality_report(
    municipios: DataFrame,
    projetos: DataFrame,
    pagamentos: DataFrame,
    beneficiarios: DataFrame,
) -> DataFrame:
    """Violations per cleaning rule plus nulls per key column, from cleaned tables.

    ``projetos``, ``pagamentos`` and ``beneficiarios`` are the outputs of the
    cleaning rules (flags present); ``municipios`` is passed through. Twenty
    rows when all columns exist: five with ``regra = 'regra'`` and fifteen with
    ``regra = 'nulos'``. An absent column counts 0.
    """
    tables = {"municipios": municipios, "projetos": projetos, "beneficiarios": beneficiarios, "pagamentos": pagamentos}
    parts = [_table_counts(tables[name], name, with_rules=True) for name in TABLE_ORDER]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def audit_null_keys(
    municipios: DataFrame,
    projetos: DataFrame,
    pagamentos: DataFrame,
    beneficiarios: DataFrame,
) -> DataFrame:
    """Nulls in each key column of each cleaned table (15 rows); drops nothing.

    Only true nulls count; payments are counted over their cleaned rows, whose
    payment date is the parsed one.
    """
    tables = {"municipios": municipios, "projetos": projetos, "beneficiarios": beneficiarios, "pagamentos": pagamentos}
    parts = [_table_counts(tables[name], name, with_rules=False).drop("regra") for name in TABLE_ORDER]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
