"""Command line: list the queries, or run one over a data folder and write its result.

    python -m shoreflow list
    python -m shoreflow run order_totals --data /path/to/tables --out /path/to/result [--format parquet]
    python -m shoreflow show order_totals --data /path/to/tables [--rows 20]
"""

from __future__ import annotations

import argparse

from shoreflow.plans.catalog import catalog
from shoreflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoreflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list query names")
    for command in ("run", "show"):
        p = sub.add_parser(command)
        p.add_argument("query")
        p.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
        p.add_argument("--master", default=None, help="Spark master; default from spark-submit")
        if command == "run":
            p.add_argument("--out", required=True)
            p.add_argument("--format", default="parquet")
        else:
            p.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    queries = catalog()
    if args.command == "list":
        for name, fn in queries.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session(args.master)
    result = queries[args.query](spark, args.data)
    if args.command == "run":
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
