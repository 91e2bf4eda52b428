"""Run one job from the command line.

    python -m salesmart JOB SOURCE_DIR [--output PATH] [--show N] [--master URL]

Without ``--output`` the first rows are printed; with it the result is
written as Parquet to PATH (overwriting it).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from salesmart import jobs
from salesmart.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m salesmart", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder with one <table>.parquet per raw table")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.master:
        spark = build_session(args.master)
    else:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.appName("salesmart").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
