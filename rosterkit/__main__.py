"""Run one job from the command line.

    python -m rosterkit <job> <input folder> [--out PATH] [--show N]

Without ``--out`` the first N rows (default 20) are printed; with it the result is
written as Parquet to PATH, which must not exist yet.  ``python -m rosterkit --list``
names the jobs.  Jobs that checkpoint or leave tables behind need
``spark.checkpoint.dir`` (pass it with ``--conf spark.checkpoint.dir=...``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rosterkit import jobs
from rosterkit.session import build_session
from rosterkit.sources.sinks import write_table


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if f.__module__ == jobs.__name__ and not n.startswith("_") and n != "run_date")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rosterkit")
    parser.add_argument("job", nargs="?")
    parser.add_argument("input", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.input:
        parser.error(f"unknown job {args.job!r} or missing input folder; see --list")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(conf=conf)
    result = getattr(jobs, args.job)(spark, args.input)
    if args.out:
        write_table(result, args.out)
        print(f"wrote {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
