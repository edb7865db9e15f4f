"""Run one job from the command line and write its result as a table.

    python -m airlens top_states /data/airquality /data/out/top_states
    python -m airlens headline_metrics /data/airquality /data/out/ca --state CA --hours 48 --as-of 2026-06-15T00:00:00+00:00
    python -m airlens --list

The session comes from ``SparkSession.builder.getOrCreate()``, so the master and
other settings come from the usual Spark configuration (spark-defaults.conf or
PYSPARK_SUBMIT_ARGS).

The job reads the tables folder and its result is written to the output path in
the chosen format (Parquet by default); an existing output is an error unless
``--mode overwrite`` (or append/ignore) is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from airlens import jobs

#: Options that jobs take, by the name of their keyword parameter.
CONTROLS = {"view": ("as_of", "hours", "state", "pollutant"), "span": ("as_of", "hours"), "folder": ("folder",), "cleaned": ("cleaned",),
            "as_of": ("as_of",), "hours": ("hours",)}
HELPERS = {"readings_table", "feed_table", "requests_table"}


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in HELPERS
    }


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="airlens", description="Run an airlens job and write its result.")
    parser.add_argument("job", nargs="?", help="job name, e.g. top_states")
    parser.add_argument("tables_dir", nargs="?", help="folder holding mediciones.parquet and the other tables")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument(
        "--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append", "ignore"],
        help="what to do if the output exists (default: fail)",
    )
    parser.add_argument("--as-of", help="end of the window, an ISO instant with zone")
    parser.add_argument("--hours", type=int, help="length of the window")
    parser.add_argument("--state", help="only this state")
    parser.add_argument("--pollutant", help="only this pollutant")
    parser.add_argument("--folder", help="where a stream, backfill or model is kept, so that a later run can continue it")
    parser.add_argument("--cleaned", help="a stored result of clean_readings, so that the job need not clean the readings again")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; use --list")
    controls = {name: getattr(args, name) for name in (*CONTROLS["view"], "folder", "cleaned") if getattr(args, name) is not None}
    accepted = {name for kind in inspect.signature(registry[args.job]).parameters for name in CONTROLS.get(kind, ())}
    if unknown := sorted(controls.keys() - accepted):
        parser.error(f"{args.job} does not take {', '.join(unknown)}")
    spark = SparkSession.builder.appName(f"airlens-{args.job}").getOrCreate()
    registry[args.job](spark, args.tables_dir, **controls).write.mode(args.mode).format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
