"""Run one job over a folder of tables and write or show its result.

    python -m tidemark list
    python -m tidemark full_migration /data/run-2026-03-02 --out /data/out/destination
    python -m tidemark verify_migration /data/run-2026-03-02 --show 20

The session comes from ``tidemark.session.build_session`` unless one is
already active (for example under ``spark-submit``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidemark.plans import audit, export, feed, live, load, monitoring, replication, verification

JOB_MODULES = (replication, live, verification, monitoring, feed, load, audit, export)


def jobs() -> dict:
    """Every public ``(spark, folder)`` job of the plans modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "folder"] and rest_defaulted:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", default=None, help="Spark master when no session is active")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; try 'list'")
    from pyspark.sql import SparkSession
    from tidemark.session import build_session
    spark = SparkSession.getActiveSession() or build_session(master=args.master or "local[*]")
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
