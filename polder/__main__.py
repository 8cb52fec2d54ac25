"""Command line: run one job over a data folder and write its result as Parquet.

    python -m polder list
    python -m polder run enrich_scenes /data/survey /data/out/enriched
    python -m polder run tile_cells /data/survey /data/out/cells --show 5

Spark settings come from the usual places (``spark-submit`` options or
``spark-defaults.conf``); without a cluster master the job runs locally.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from polder.plans import canopy, deliveries, gapfill, incremental, points, quality, regions, scenes

MODULES = [points, deliveries, scenes, regions, quality, gapfill, canopy, incremental]


def available_jobs() -> dict:
    """Every public ``job(spark, data_dir)`` of the plan modules, by name."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "root"] and rest_optional:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="polder", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out", nargs="?", help="Parquet folder for the result (overwritten)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m polder list'", file=sys.stderr)
        return 2
    builder = SparkSession.builder.appName(f"polder-{args.job}")
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
