"""Run one analysis from the command line.

    python -m tablewright list
    python -m tablewright run prices.holding_returns /data/tables --show 20
    python -m tablewright run corpus.corpus_keyword_context /data/tables --out /shared/reports/kwic --format csv

``run`` builds a session (local unless ``--master`` names a cluster), calls
the query on the data folder and shows the first rows or writes the result.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from pyspark.sql import SparkSession

PLAN_MODULES = [
    "plans.apps", "plans.captures", "plans.cars", "plans.catalogue", "plans.catalogue_files", "plans.census", "plans.corpus",
    "plans.crime", "plans.deals", "plans.degrees", "plans.forum", "plans.loans", "plans.prices", "plans.reads", "plans.risk",
    "plans.sessions", "plans.stores",
    "streaming.keyword_stream", "streaming.hourly_stream", "streaming.price_upsert",
]


def available() -> dict[str, object]:
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"tablewright.{name}")
        short = name.split(".", 1)[1]
        for fn_name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not fn_name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                    found[f"{short}.{fn_name}"] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tablewright")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the analyses")
    run = sub.add_parser("run", help="run one analysis")
    run.add_argument("query", help="module.function, as printed by 'list'")
    run.add_argument("data_dir", help="folder with one <table>.parquet per input table")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--out", help="write the result here instead of printing")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    queries = available()
    if args.command == "list":
        for name, fn in sorted(queries.items()):
            first = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:45s} {first}")
        return 0
    if args.query not in queries:
        print(f"unknown analysis {args.query!r}; try 'list'", file=sys.stderr)
        return 2
    spark = SparkSession.builder.master(args.master).appName(f"tablewright {args.query}").getOrCreate()
    result = queries[args.query](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
