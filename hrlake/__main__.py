"""Command line: run one job over a source folder.

    python -m hrlake refresh_layers /data/hr-extracts
    python -m hrlake department_report /data/hr-extracts --as-of 2026-05-03 --show 20
    python -m hrlake employee_history /data/hr-extracts --output /data/exports/history

Jobs are the functions of ``hrlake.plans`` and ``hrlake.streaming`` that take
``(spark, source_dir)``; ``--list`` prints them with their purpose.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from hrlake.plans import feed_jobs, incremental, jobs
from hrlake.streaming import jobs as streams

MODULES = [jobs, incremental, feed_jobs, streams]


def available_jobs() -> dict:
    """Public functions whose first two parameters are (spark, source_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    found = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m hrlake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding the source tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--as-of", help="reporting date, yyyy-mm-dd (default: today, UTC)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--output", help="also write the result as Parquet to this folder")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            print(f"{name:34s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in found or not args.source_dir:
        parser.error("give a job from --list and a source folder")
    from hrlake.session import build_session

    spark = build_session()
    fn = found[args.job]
    now = dt.datetime.now(dt.timezone.utc)  # read once, so all tables of a run carry the same stamp
    clock = {"as_of": dt.date.fromisoformat(args.as_of) if args.as_of else now.date(), "run_ts": now}
    kwargs = {k: v for k, v in clock.items() if k in inspect.signature(fn).parameters}
    result = fn(spark, args.source_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
