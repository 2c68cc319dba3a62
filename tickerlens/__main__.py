"""Run one job by name and write its result as Parquet.

    python -m tickerlens JOB ROOT OUT [--mode overwrite|append|errorifexists]
    python -m tickerlens --list

``ROOT`` is the folder holding the input tables; ``OUT`` receives the
result.  Jobs that land files also need ``spark.checkpoint.dir`` set to a
shared folder.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    from tickerlens.plans.catalog import JOBS

    parser = argparse.ArgumentParser(prog="tickerlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--mode", default="errorifexists", choices=["overwrite", "append", "errorifexists"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.root and args.out):
        parser.error("JOB, ROOT and OUT are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tickerlens-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.root).write.mode(args.mode).parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
