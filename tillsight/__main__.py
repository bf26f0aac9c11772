"""Command line: run the report refresh, a windowed refresh or one named query.

    python -m tillsight refresh --source DIR [--as-of YYYY-MM-DD]
    python -m tillsight refresh-window --source DIR --from YYYY-MM-DD [--as-of YYYY-MM-DD]
    python -m tillsight query NAME --source DIR [--output DIR] [--as-of YYYY-MM-DD]

Without ``--as-of`` the run date is today. Spark settings come from the usual places
(spark-submit, spark-defaults); ``spark.checkpoint.dir`` names the shared folder for tables.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from tillsight.config import ReportParams
from tillsight.plans import queries
from tillsight.plans.reporting import CashReport


def query_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "source_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillsight", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="rebuild the four report tables")
    window = sub.add_parser("refresh-window", help="recompute the sales table from a date on")
    window.add_argument("--from", dest="refresh_from", required=True, type=dt.date.fromisoformat)
    query = sub.add_parser("query", help="run one named query")
    query.add_argument("name", choices=query_names())
    query.add_argument("--output", help="write the result here as Parquet instead of showing it")
    for p in (refresh, window, query):
        p.add_argument("--source", required=True, help="folder of the source tables")
        p.add_argument("--as-of", type=dt.date.fromisoformat, help="run date (default: today)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tillsight-{args.command}").getOrCreate()
    as_of = args.as_of.isoformat() if args.as_of else "today"
    spark.conf.set(queries.AS_OF_KEY, as_of)
    if args.command == "query":
        df = getattr(queries, args.name)(spark, args.source)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(50, truncate=False)
        return
    report = CashReport.open(spark, args.source, ReportParams(as_of=args.as_of))
    if args.command == "refresh":
        result = report.refresh()
        result.row_counts.show(truncate=False)
        result.preview.show(20, truncate=False)
    else:
        print(report.refresh_window(args.refresh_from).count(), "rows in the sales table")


if __name__ == "__main__":
    main()
