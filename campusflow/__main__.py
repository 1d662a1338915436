"""Command line: run one job over a table folder.

    python -m campusflow list
    python -m campusflow run unit_indicators /data/enrollments --show 20
    python -m campusflow run fact_enrollments /data/enrollments --output /shared/fact --format parquet

``--output`` writes the job's result (Parquet or CSV); without it the first
rows are shown. Spark settings come from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from campusflow import jobs


def job_names() -> list[str]:
    return sorted(n[4:] for n, f in inspect.getmembers(jobs, inspect.isfunction) if n.startswith("run_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="campusflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("tables_dir")
    run.add_argument("--output")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = SparkSession.builder.appName(f"campusflow-{args.job}").getOrCreate()
    df = getattr(jobs, "run_" + args.job)(spark, args.tables_dir)
    if args.output:
        writer = df.write.mode("overwrite")
        (writer.option("header", "true").csv(args.output) if args.format == "csv" else writer.parquet(args.output))
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
