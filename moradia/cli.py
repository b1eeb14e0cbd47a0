"""Command line for the portfolio jobs.

    python -m moradia.cli refresh    --raw DIR --out DIR [--csv ENCODING] [--as-of YYYY-MM-DD] [--run-id ID]
    python -m moradia.cli clean      --raw DIR --out DIR [--csv ENCODING] [--run-id ID]
    python -m moradia.cli indicators --cleaned DIR --out DIR [--as-of YYYY-MM-DD] [--top K]
    python -m moradia.cli export-csv --cleaned DIR --out DIR
    python -m moradia.cli run NAME   --raw DIR --out PATH [--format parquet|csv]
    python -m moradia.cli list

``run`` writes the result of one named job over the raw tables in ``--raw``
(see ``list``). With ``--csv`` the raw tables are CSV text in that encoding,
by default UTF-8, instead of Parquet. On a cluster, submit the same module with ``spark-submit``
and ship the package with ``--py-files``; the master and resources come from
``spark-submit``, and ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from moradia.plans import entrypoints, jobs
from moradia.rules import TOP_K_DEFAULT
from moradia.session import build_session
from moradia.sources.csv import write_csv_table


def named_jobs() -> dict:
    """Jobs ``run`` accepts: every function of (spark, folder) returning a DataFrame."""
    names = [n for n in dir(entrypoints) if not n.startswith("_")
             and getattr(getattr(entrypoints, n), "__module__", "") == entrypoints.__name__]
    table = {n: getattr(entrypoints, n) for n in names}
    table["portfolio_sql_reports"] = jobs.portfolio_sql_reports_job
    return dict(sorted(table.items()))


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="moradia", description="Housing-portfolio Spark jobs")
    sub = p.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="cleaning then indicators, restartable by run id")
    refresh.add_argument("--raw", required=True)
    refresh.add_argument("--out", required=True)
    refresh.add_argument("--as-of", type=_date, default=dt.date.today(), help="reference date (default: today)")
    refresh.add_argument("--run-id")
    refresh.add_argument("--csv", nargs="?", const="UTF-8", metavar="ENCODING", help="raw tables are CSV text (default encoding: UTF-8)")
    clean = sub.add_parser("clean", help="write the cleaned layer and its quality report")
    clean.add_argument("--raw", required=True)
    clean.add_argument("--out", required=True)
    clean.add_argument("--run-id")
    clean.add_argument("--csv", nargs="?", const="UTF-8", metavar="ENCODING", help="raw tables are CSV text (default encoding: UTF-8)")
    ind = sub.add_parser("indicators", help="write the indicator tables and the consolidated report")
    ind.add_argument("--cleaned", required=True)
    ind.add_argument("--out", required=True)
    ind.add_argument("--as-of", type=_date, default=dt.date.today(), help="reference date (default: today)")
    ind.add_argument("--top", type=int, default=TOP_K_DEFAULT)
    csv = sub.add_parser("export-csv", help="write the cleaned tables as CSV folders")
    csv.add_argument("--cleaned", required=True)
    csv.add_argument("--out", required=True)
    run = sub.add_parser("run", help="write the result of one named job")
    run.add_argument("name", choices=sorted(named_jobs()))
    run.add_argument("--raw", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    sub.add_parser("list", help="list the named jobs")
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    if args.command == "list":
        for name, job in named_jobs().items():
            print(f"{name}: {(job.__doc__ or '').strip()}")
        return 0
    spark = build_session(app_name=f"moradia-{args.command}")
    if args.command == "refresh":
        result = jobs.refresh_portfolio(spark, args.raw, args.out, args.as_of, run_id=args.run_id, csv_encoding=args.csv)
    elif args.command == "clean":
        result = jobs.clean_portfolio(spark, args.raw, args.out, run_id=args.run_id, csv_encoding=args.csv)
    elif args.command == "indicators":
        result = jobs.build_indicators(spark, args.cleaned, args.out, args.as_of, k=args.top)
    elif args.command == "export-csv":
        result = jobs.csv_export(spark, args.cleaned, args.out)
    else:
        df = named_jobs()[args.name](spark, args.raw)
        if args.format == "csv":
            write_csv_table(df, args.out)
        else:
            df.write.mode("overwrite").parquet(args.out)
        print(f"wrote {args.name} to {args.out}")
        return 0
    if args.command in ("refresh", "indicators"):
        # The consolidated report can be large: print its rows per section.
        result = result.groupBy("secao").count()
    for row in result.collect():
        print(*row, sep="\t")
    return 0


if __name__ == "__main__":
    sys.exit(main())
