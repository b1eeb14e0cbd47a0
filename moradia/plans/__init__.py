"""Logical plans of the portfolio jobs: reports, indicators, summaries and jobs."""

from __future__ import annotations

from pathlib import Path

_SQL_FOLDERS = (Path(__file__).parent, Path(__file__).parent.parent / "operators")


def reference_sql(name: str) -> str:
    """Plain SQL (DuckDB dialect, over the raw tables as views) stating what job ``name`` returns.

    Each statement lies beside the code of its job; the test suite runs it
    with DuckDB and compares the rows with the Spark job's.
    """
    for folder in _SQL_FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text(encoding="utf-8")
    raise KeyError(name)


def reference_sql_names() -> list[str]:
    """Names of all jobs with reference SQL."""
    return sorted(p.stem for folder in _SQL_FOLDERS for p in folder.glob("*.sql"))
