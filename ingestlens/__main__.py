"""Run one catalogue job from the command line.

    python -m ingestlens JOB DATA_DIR [--set NAME=VALUE ...] [--show N] [--output PATH]

``DATA_DIR`` holds the operational tables as ``<name>.parquet``.  ``--set``
passes a job parameter, e.g. ``--set grain=hour`` for ``report_run_entry`` or
``--set as_of=2026-12-31T15:30:00``; ISO dates and times and integers are
converted.  The result is shown, or written as Parquet to ``PATH``.
``python -m ingestlens --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import date, datetime

from pyspark.sql import SparkSession

from ingestlens.plans import jobs


def catalogue() -> dict[str, object]:
    """Jobs of :mod:`ingestlens.plans.jobs`: public functions of (spark, data_dir, ...)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out[name] = fn
    return out


def _value(text: str):
    for parse in (int, datetime.fromisoformat, date.fromisoformat):
        try:
            value = parse(text)
        except ValueError:
            continue
        if parse is datetime.fromisoformat and "T" not in text and " " not in text:
            continue
        return value
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ingestlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--output", help="write the result as Parquet to this folder")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a job parameter")
    args = parser.parse_args(argv)
    known = catalogue()
    if args.list or not args.job:
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    spark = SparkSession.builder.appName(f"ingestlens-{args.job}").getOrCreate()
    params = dict(item.split("=", 1) for item in args.set)
    result = known[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
