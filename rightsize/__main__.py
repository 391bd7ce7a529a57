"""Run one job from the command line.

    python -m rightsize list
    python -m rightsize <job> <tables_dir> [--show N] [--out PATH]

A job is any function of (spark, tables_dir) in ``rightsize.plans`` or
``rightsize.streaming``.  ``--show`` prints the first N result rows; ``--out``
writes the whole result as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from rightsize.plans import (
    capacity_jobs,
    csv_load,
    exploration,
    feature_jobs,
    monitoring_jobs,
    prelaunch,
    retraining,
    scoring_jobs,
    trace_jobs,
    training_jobs,
)
from rightsize.streaming import jobs as streaming_jobs

MODULES = [trace_jobs, exploration, feature_jobs, scoring_jobs, monitoring_jobs, capacity_jobs, training_jobs,
           csv_load, prelaunch, retraining, streaming_jobs]


def jobs() -> dict:
    """Public functions of (spark, tables_dir) that return a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and returns_frame:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rightsize", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir; try 'python -m {parser.prog} list'")
    spark = SparkSession.builder.appName(f"rightsize-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
