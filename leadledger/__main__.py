"""Command line: run one query over a folder of exports.

    python -m leadledger romi_by_source /data/crm_exports --out /data/reports/romi
    spark-submit --py-files leadledger.zip leadledger/__main__.py full_analysis_run /data/crm_exports

Without ``--out`` the result is shown; with it, written as Parquet (replacing
an earlier result). ``python -m leadledger --list`` names every query.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from leadledger import runs


def available() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(runs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == runs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="leadledger", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder with the raw export tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--rows", type=int, default=50, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(available()))
        return
    if args.query not in available():
        parser.error(f"unknown query {args.query!r}; see --list")
    if not args.tables_dir:
        parser.error("tables_dir is required")
    spark = SparkSession.builder.appName(f"leadledger-{args.query}").getOrCreate()
    result = getattr(runs, args.query)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
