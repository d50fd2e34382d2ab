"""Run one job over a folder of stored tables from the command line.

    python -m quayside list
    python -m quayside run classify_catalogue /data/publications --output /data/out/classified.parquet
    python -m quayside run weekday_share /data/publications --show 10

Jobs are the public ``job(spark, base_dir)`` functions of ``quayside.plans``.
Without ``--output`` the result is counted (and optionally shown); with it,
the result is written as Parquet through a staging folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from quayside.plans import archive, cache, catalogue, classification, listings, pages, reduction, review, runs, streams, updates

MODULES = (listings, pages, cache, classification, reduction, catalogue, runs, review, updates, archive, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quayside")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("base_dir", help="folder holding <table>.parquet")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master when no session is configured")
    args = parser.parse_args(argv)

    found = jobs()
    if args.command == "list":
        for name in sorted(found):
            doc = (found[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from quayside.session import build_session
    from quayside.sources.tables import write_table

    spark = build_session(args.master) if args.master else build_session()
    result = found[args.job](spark, args.base_dir)
    if args.output:
        write_table(result, args.output)
    else:
        print(f"{result.count()} rows")
    if args.show:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
