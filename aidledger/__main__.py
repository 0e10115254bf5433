"""Run one ledger job from the command line and store its result as Parquet.

    python -m aidledger list
    python -m aidledger run report_payments_by_case /data/ledger /data/out/payments_by_case

``run`` starts (or joins) a Spark session with the settings the jobs are
planned for, runs the job over the tables under the ledger folder and writes
its rows to a new output folder; an existing output folder is an error, never
overwritten.  Tables the job writes on its way (its own report table, XML
documents, streaming checkpoints) go under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aidledger import streaming
from aidledger.plans import allocation, cleaning, exports, granted, paid, quality, report_xml, reports, statistics, weeks
from aidledger.session import configure
from aidledger.sources.sql import run_sql

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Every job taking ``(spark, root)``, by name."""
    found: dict[str, Job] = {}
    for module in (reports, granted, paid, weeks, allocation, statistics, quality, cleaning, exports, report_xml, streaming):
        for name, value in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(value):
                continue
            params = list(inspect.signature(value).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = value
    found["sql_result"] = run_sql
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m aidledger", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job and write its rows as Parquet")
    run.add_argument("job")
    run.add_argument("root", help="folder holding <table>.parquet for the ten ledger tables")
    run.add_argument("output", help="new folder for the job's rows")
    args = parser.parse_args(argv)

    known = jobs()
    if args.command == "list":
        for name, job in known.items():
            doc = (inspect.getdoc(job) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = configure(SparkSession.builder.appName(f"aidledger {args.job}")).getOrCreate()
    known[args.job](spark, args.root).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
