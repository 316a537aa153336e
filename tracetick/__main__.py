"""Run a job from the command line.

    python -m tracetick list
    python -m tracetick run JOB DATA_DIR [--param NAME=VALUE ...] [--save PATH] [--show N]

``DATA_DIR`` holds the trace tables as ``<name>.parquet`` (for
``part_index_from_files`` and ``usage_csv_to_table``, a folder of usage
files). Parameters are passed to the job as keyword arguments; integers and
floats are converted. ``--save`` writes the result as Parquet.
"""

from __future__ import annotations

import argparse
import sys


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tracetick")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    run.add_argument("--save", metavar="PATH")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    from tracetick.plans import catalog

    jobs = catalog()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = _value(value)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tracetick-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data_dir, **params)
    if args.save:
        result.write.parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
