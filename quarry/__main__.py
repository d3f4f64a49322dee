"""Run one job and write its result.

    python -m quarry JOB BASE_DIR OUT_DIR [--format parquet|json|csv] [--master URL]
    python -m quarry --list
"""

from __future__ import annotations

import argparse
import sys

from quarry.plans.catalog import JOBS
from quarry.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry", description="Run a quarry job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("out_dir", nargs="?", help="new folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None, help="Spark master; default from the environment")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    if args.list:
        for name, fn in sorted(JOBS.items()):
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:26s} {summary}")
        return 0
    if not (args.job and args.base_dir and args.out_dir):
        parser.error("JOB, BASE_DIR and OUT_DIR are required")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")

    spark = build_session(master=args.master, app_name=f"quarry-{args.job}")
    result = JOBS[args.job](spark, args.base_dir)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
