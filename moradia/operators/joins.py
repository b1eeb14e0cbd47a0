"""Joins of the portfolio tables.

Municipalities are a small dimension (a few thousand rows that do not grow
with the portfolio); they are broadcast once their row count is checked.
Projects grow with the portfolio, so joins against them are left to Spark's
join selection: a broadcast while they are small, a shuffle join beyond. For
the row-level payment join, hot project ids and null ids are salted over
several tasks (``salted_left_join``); adaptive execution splits whatever
skew remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moradia.functions.dates import to_date_column

# Largest dimension, in rows, that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 200_000

MUNICIPALITY_ATTRIBUTES = ("nome_municipio", "uf", "populacao", "idhm", "deficit_habitacional")


def is_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows now; for a Parquet table, from its footers alone."""
    return df.count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    Above the bound the join falls back to a shuffle join.
    """
    return F.broadcast(df) if is_bounded(df, max_rows) else df


def municipality_lookup(municipios: DataFrame, columns=MUNICIPALITY_ATTRIBUTES) -> DataFrame:
    """``id_municipio`` and the requested attributes, ready to broadcast."""
    return broadcast_if_bounded(municipios.select("id_municipio", *columns))


def with_municipality(projects: DataFrame, municipios: DataFrame, how: str = "left",
                      columns=MUNICIPALITY_ATTRIBUTES) -> DataFrame:
    """Attach municipality attributes to each project row.

    ``how="left"`` keeps projects whose municipality is null or unknown (their
    attributes are null); ``how="inner"`` drops them. Null ids never match.
    Municipality ids are unique, so no project row is repeated.
    """
    lookup = municipality_lookup(municipios, columns)
    joined = projects.join(lookup, on="id_municipio", how=how)
    return joined.select(*projects.columns, *(c for c in columns if c not in projects.columns))


def project_start_dates(projetos: DataFrame) -> DataFrame:
    """``id_projeto`` and the parsed start date of every project row with an id.

    Repeated project rows stay repeated, so a payment joined to them repeats.
    """
    return projetos.select(
        "id_projeto", to_date_column(projetos, "dt_inicio").alias("dt_inicio")
    ).where(F.col("id_projeto").isNotNull())


# A key is hot when it holds at least this share of the left side's rows.
HOT_KEY_SHARE = 0.01
# Number of tasks a hot key's rows are spread over.
HOT_KEY_SALTS = 32
# The same where every key is spread, which repeats the whole right side.
EVERY_KEY_SALTS = 8
SALT = "_salt"


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Values of ``key`` that may hold at least ``share`` of the rows of ``df``.

    One pass over the key column with Spark's frequent-items sketch; at most
    about ``1 / share`` values come back (false positives are possible and
    harmless), so the list is bounded whatever the table size.
    """
    row = df.select(key).where(F.col(key).isNotNull()).stat.freqItems([key], support=share).first()
    return sorted(v for v in (row[0] if row else []) if v is not None)


def repeated_per_salt(right: DataFrame, salts: int = EVERY_KEY_SALTS) -> DataFrame:
    """Each row of ``right`` once for every salt, for a join in which any key may be hot."""
    return right.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))


def row_salt(left: DataFrame, salts: int = EVERY_KEY_SALTS) -> Column:
    """A salt from a hash of the whole row, so that a retried task salts alike."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salts)).cast("int")


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    hot: list,
    salts: int = HOT_KEY_SALTS,
) -> DataFrame:
    """``left.join(right, key, "left")`` with hot and null keys spread over tasks.

    Left rows whose key is hot or null get a salt from a hash of the whole
    row (deterministic, so a retried task salts alike); the right rows of hot
    keys are repeated once per salt and all other right rows get salt 0. Each
    left row still meets every right row of its key exactly once, and null
    keys still match nothing, but no single task receives all rows of one key.
    Right rows with a null key are dropped (they can never match).
    """
    spread = row_salt(left, salts)
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    salted_left = left.withColumn(
        SALT, F.when(is_hot | F.col(key).isNull(), spread).otherwise(F.lit(0))
    )
    repeats = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_right = right.where(F.col(key).isNotNull()).withColumn(SALT, F.explode(repeats))
    joined = salted_left.join(salted_right, on=[key, SALT], how="left")
    right_only = [c for c in right.columns if c != key and c not in left.columns]
    return joined.select(*left.columns, *right_only)


def lookup_join(left: DataFrame, right: DataFrame, key: str, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``left.join(right, key, "left")``, by broadcast while ``right`` has at most ``max_rows`` rows.

    Beyond that both sides are shuffled, with hot and null keys of ``left`` spread over tasks.
    """
    if is_bounded(right, max_rows):
        return left.join(F.broadcast(right), key, "left").select(*left.columns, *(c for c in right.columns if c not in left.columns))
    return salted_left_join(left, right, key, hot_keys(left, key))
