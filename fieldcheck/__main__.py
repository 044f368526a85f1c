"""Run one job from the command line and write its result.

    python -m fieldcheck consolidated_trend --data-dir /data/audit --out /reports/trend \\
        --param start=2026-03-01 --param end=2026-05-31

    spark-submit --py-files fieldcheck.zip -m fieldcheck ...   (or any launcher
    that runs this module on the driver)

Jobs are the public functions of the plan modules that take
``(spark, data_dir, ...)``; ``--list`` prints them.  The result is written as
Parquet (default), CSV with a header, or shown on the console.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from fieldcheck.plans import analytics, exports, imports, maintenance, notes, registry, reports, stored
from fieldcheck.session import build_session
from fieldcheck.streaming import jobs as streams

# Jobs that write tables come first, before those of the same name that only return rows.
_MODULES = [stored, maintenance, exports, reports, notes, imports, registry, analytics]


def available_jobs() -> dict:
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found.setdefault(name, fn)
    for name, fn in inspect.getmembers(streams, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if name.startswith("run_") and fn.__module__ == streams.__name__ and params[:2] == ["spark", "data_dir"]:
            found[f"stream_{name[4:]}"] = fn
    return found


def parse_params(job, pairs: list[str]) -> dict:
    """Parameters of a job from ``name=value`` texts, read as the kind of value that each defaults to.

    Lists are separated by commas; a parameter without a default stays text.
    """
    known = inspect.signature(job).parameters
    out = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        if key not in known:
            raise ValueError(f"no parameter {key!r}; there are {', '.join(list(known)[2:])}")
        default = known[key].default
        if isinstance(default, bool):
            out[key] = value.lower() == "true"
        elif isinstance(default, int):
            out[key] = int(value)
        elif isinstance(default, (tuple, list)):
            out[key] = value.split(",")
        else:
            out[key] = value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fieldcheck", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--data-dir", help="folder holding the stored tables")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", choices=["parquet", "csv", "show"], default="parquet")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--master", help="Spark master, when not set by the launcher")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(name)
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.data_dir:
        parser.error("--data-dir is required")
    spark = build_session(args.master, app_name=f"fieldcheck-{args.job}")
    result = jobs[args.job](spark, args.data_dir, **parse_params(jobs[args.job], args.param))
    if args.format == "show":
        result.show(50, truncate=False)
    elif not args.out:
        parser.error("--out is required unless --format show")
    elif args.format == "csv":
        result.write.mode("overwrite").option("header", True).csv(args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
