"""Command line: run a full refresh or a single job.

    python -m ledgerhouse refresh SOURCE_DIR WAREHOUSE_DIR [--resume] [--no-checks] [--lenient]
    python -m ledgerhouse job NAME SOURCE_DIR [--output PATH] [--show N]

`refresh` exits with status 1 when any data check fails (unless --lenient),
after all tables are written. `job` runs one function of ledgerhouse.jobs and
either shows its first rows or writes the whole result as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ledgerhouse import jobs
from ledgerhouse.plans.warehouse import RefreshFailed, refresh_warehouse
from ledgerhouse.session import apply_recommended_conf


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerhouse")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="build every layer and run the 52 checks")
    refresh.add_argument("source_dir")
    refresh.add_argument("warehouse_dir")
    refresh.add_argument("--resume", action="store_true", help="keep tables already complete for the same files")
    refresh.add_argument("--no-checks", action="store_true")
    refresh.add_argument("--lenient", action="store_true", help="report failing checks without failing the run")
    job = sub.add_parser("job", help="run one job")
    job.add_argument("name")
    job.add_argument("source_dir")
    job.add_argument("--output", help="write the result as Parquet to this folder")
    job.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ledgerhouse-{args.command}").getOrCreate()
    apply_recommended_conf(spark)
    if args.command == "refresh":
        try:
            counts = refresh_warehouse(
                spark, args.source_dir, args.warehouse_dir,
                run_checks=not args.no_checks, resume=args.resume, strict=not args.lenient,
            )
        except RefreshFailed as failure:
            print(failure, file=sys.stderr)
            return 1
        counts.show(30, truncate=False)
        return 0
    fn = getattr(jobs, args.name, None)
    if fn is None or args.name.startswith("_") or not callable(fn):
        print(f"unknown job: {args.name}", file=sys.stderr)
        return 2
    result = fn(spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
