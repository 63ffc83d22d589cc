"""Command-line runner: ``python -m firmlens <job> <source> [<output>]``.

Runs one job over a source folder of the firm's tables and writes its result
as Parquet to ``output`` (or shows the first rows when no output is given).
``python -m firmlens --list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import DataFrame

from firmlens.session import build_session

JOB_MODULES = [
    "firmlens.plans.time_tracking",
    "firmlens.plans.people",
    "firmlens.plans.staffing",
    "firmlens.plans.money",
    "firmlens.plans.projects",
    "firmlens.plans.documents",
    "firmlens.plans.reports",
    "firmlens.plans.warehouse",
    "firmlens.plans.quality",
    "firmlens.plans.ingest",
    "firmlens.streaming.timesheet_hours",
]


def jobs() -> dict:
    """Public functions of the job modules taking (spark, source, ...) and returning a DataFrame."""
    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            signature = inspect.signature(fn)
            returns = signature.return_annotation
            if list(signature.parameters)[:2] == ["spark", "source"] and returns in ("DataFrame", DataFrame):
                found[attr] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="firmlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:38s} {doc[0] if doc else ''}")
        return
    if args.job not in available or not args.source:
        parser.error(f"unknown job or missing source: {args.job}")
    spark = build_session(f"firmlens-{args.job}")
    result = available[args.job](spark, args.source)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
