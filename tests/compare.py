"""Row-set comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("municipios", "projetos", "pagamentos", "beneficiarios", "atendimentos_anteriores")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, bool) or v is None:
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("d", v.date())
    return ("s", v)


def _sort_key(row):
    out = []
    for kind, v in row:
        if v is None:
            out.append((0, ""))
        elif kind == "n":
            if math.isfinite(v) and v.is_integer() and abs(v) < 1e15:
                out.append((1, f"{int(v):+020d}"))
            else:
                out.append((1, f"{v:.6e}" if math.isfinite(v) else str(v)))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b) -> bool:
    (ka, va), (kb, vb) = a, b
    if va is None or vb is None:
        return va is None and vb is None
    if ka == "n" and kb == "n":
        return math.isclose(va, vb, rel_tol=1e-9, abs_tol=1e-9)
    return va == vb


def diff_rows(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Differences between two row multisets ([] when equal)."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(a) != len(b):
        return [f"row count {len(a)} != {len(b)}"]
    problems = []
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"spark {ra} != duckdb {rb}")
            if len(problems) >= limit:
                break
    return problems
