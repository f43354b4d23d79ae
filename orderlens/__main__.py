"""Command line: run one job over a folder of tables and write its result.

    python -m orderlens list
    python -m orderlens run rebuild_report /data/crm --out /data/reports/today --format csv

The result is written with Spark (Parquet by default, or CSV with a header); nothing is
collected to the local process. Set ``spark.checkpoint.dir`` (for example with
``--conf spark.checkpoint.dir=hdfs:///tmp/orderlens``) when running on a cluster.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from orderlens.plans import (
    backfills,
    fetch_audit,
    loads,
    models,
    operator_reports,
    order_lifecycle,
    outcomes,
    publication,
    tables,
)
from orderlens.streaming import loads as streaming
from orderlens.streaming import sessions as stream_sessions

MODULES = [loads, backfills, publication, tables, fetch_audit, operator_reports, order_lifecycle, outcomes, models, streaming, stream_sessions]

# Settings for large inputs, applied unless the session already has a value for them.
CLUSTER_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
}


def jobs() -> dict:
    """Every public job taking (spark, folder), by name; streaming forms win over batch forms."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "sf_dir"):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding change_records, log_pages and user_pages as Parquet")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job}; see 'list'")
    builder = SparkSession.builder.appName(f"orderlens-{args.job}")
    for item in args.conf:
        key, _, value = item.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    given = {item.partition("=")[0] for item in args.conf}
    launched = spark.sparkContext.getConf()
    for key, value in CLUSTER_DEFAULTS.items():
        if key not in given and not launched.contains(key):
            spark.conf.set(key, value)
    result = available[args.job](spark, args.folder)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
