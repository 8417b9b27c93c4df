"""Command line: run one job over a folder of feed tables.

    python -m chargeflow list
    python -m chargeflow run charger_count_by_state /data/feed-tables [--out /data/out/counts]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet.  The session comes from ``spark-submit``/the environment when one
is active, else a local session is started.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from chargeflow import jobs


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")
            and list(inspect.signature(fn).parameters) == ["spark", "folder"]}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chargeflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding the feed tables")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    table = available_jobs()
    if args.command == "list":
        for name in sorted(table):
            print(name)
        return
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'python -m chargeflow list'")
    spark = SparkSession.getActiveSession()
    if spark is None:
        from chargeflow.session import local_session
        spark = local_session()
    df = table[args.job](spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
