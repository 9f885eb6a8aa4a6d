"""Command line: run one job over a folder of tables.

    python -m tally list
    python -m tally run in_degree_histogram /data/tables --out /data/out/hist
    python -m tally run top_k_records /data/tables --show 10

With ``--out`` the result is written as Parquet (or ``--format csv|json``) to
a new folder; otherwise up to ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tally.plans import (access_log, citations, claim_search, claims, clients, delivery, export, influence, journeys, patents,
                         profiles, tallies, traffic)

MODULES = [citations, influence, access_log, delivery, journeys, traffic, patents, profiles, tallies, claims, claim_search,
           clients, export]


def jobs() -> dict:
    """Every public job of the plan modules that takes (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tally")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--on-error", choices=["fail", "drop"], help="what jobs that can do both do with malformed lines")
    run.add_argument("--master")
    args = parser.parse_args(argv)

    catalogue = jobs()
    if args.command == "list":
        for name in sorted(catalogue):
            doc = (catalogue[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in catalogue:
        print(f"unknown job {args.job!r}; see 'python -m tally list'", file=sys.stderr)
        return 2
    from tally.session import build_session
    spark = build_session(args.master)
    options = {"on_error": args.on_error} if args.on_error else {}
    result = catalogue[args.job](spark, args.tables_dir, **options)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
