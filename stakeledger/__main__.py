"""Command line: list the report jobs, or run one over a dataset folder and store its result.

    python -m stakeledger list
    python -m stakeledger run largest_balances /data/chain /out/largest_balances
    spark-submit --py-files stakeledger.zip stakeledger/__main__.py run daily_chain_summary /data/chain /out/summary --format json

A run writes the job's result to the output folder (Parquet by default,
replacing it) and prints the number of rows written.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from stakeledger.plans import analytics, ledger, raw, reports

_MODULES = (ledger, reports, raw, analytics)


def jobs() -> dict:
    """Every job of the form ``job(spark, root)`` in the plan modules, by name."""
    found = {}
    for mod in _MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stakeledger")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and store its result")
    run.add_argument("job")
    run.add_argument("root", help="folder holding one Parquet table per name")
    run.add_argument("out", help="output folder (replaced)")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"stakeledger-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.root)
    result.write.mode("overwrite").format(args.format).save(args.out)
    print(spark.read.format(args.format).load(args.out).count() if args.format == "parquet" else "written")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
