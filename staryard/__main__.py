"""Command line: run one job over a tables folder, or the daily refresh.

    python -m staryard run JOB TABLES_DIR OUT        # store a job's result as Parquet at OUT
    python -m staryard extract TABLES_DIR LANDING [--first-day D] [--last-day D]   # land new log days
    python -m staryard refresh LANDING WAREHOUSE --run-day D [--first-day D]
    python -m staryard backfill TABLES_DIR WAREHOUSE --first-day D --last-day D    # recount loaded download days
    python -m staryard list                          # names of the jobs

The Spark session comes from the environment (spark-submit or defaults).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from staryard.config import DEFAULT_RUN, RunSettings
from staryard.plans.refresh import refresh_warehouse
from staryard.queries import activity, contributors, downloads, extracts, logs, marts, streams
from staryard.sources.tables import DOWNLOAD_LOG, read_table

_MODULES = [downloads, activity, contributors, logs, marts, extracts, streams]


def jobs() -> dict:
    """Every public job function of the query modules, by name."""
    out = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            needed = [p for p, value in inspect.signature(fn).parameters.items() if value.default is value.empty]
            if fn.__module__ == module.__name__ and not name.startswith("_") and needed == ["spark", "tables_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="staryard")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job and store its result")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("out")
    refresh = sub.add_parser("refresh", help="load new landed files, rebuild, audit and publish")
    refresh.add_argument("landing")
    refresh.add_argument("warehouse")
    refresh.add_argument("--first-day", type=dt.date.fromisoformat, default=DEFAULT_RUN.first_day)
    refresh.add_argument("--run-day", type=dt.date.fromisoformat, required=True)
    land = sub.add_parser("extract", help="land one file per new log day, for both logs")
    land.add_argument("tables_dir")
    land.add_argument("landing")
    land.add_argument("--first-day", type=dt.date.fromisoformat)
    land.add_argument("--last-day", type=dt.date.fromisoformat)
    recount = sub.add_parser("backfill", help="recount loaded download days from the log and replace them")
    recount.add_argument("tables_dir")
    recount.add_argument("warehouse")
    recount.add_argument("--first-day", type=dt.date.fromisoformat, required=True)
    recount.add_argument("--last-day", type=dt.date.fromisoformat, required=True)
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName("staryard").getOrCreate()
    if args.command == "run":
        jobs()[args.job](spark, args.tables_dir).write.parquet(args.out)
    elif args.command == "extract":
        for job in (extracts.extract_download_counts, extracts.extract_repo_activity):
            job(spark, args.tables_dir, args.landing, args.first_day, args.last_day)
    elif args.command == "backfill":
        log = read_table(spark, args.tables_dir, DOWNLOAD_LOG)
        extracts.backfill_download_days(spark, log, args.warehouse, args.first_day, args.last_day)
    else:
        version = refresh_warehouse(spark, args.landing, args.warehouse,
                                    RunSettings(first_day=args.first_day, run_day=args.run_day), set_aside_unnamed=True)
        print(version.path)


if __name__ == "__main__":
    main()
