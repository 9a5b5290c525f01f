"""Run a job from the command line.

    python -m shoplens JOB --source DIR [--database DB --location PATH]
                           [--day DAY | --start DAY --end DAY | --days DAY,DAY,...]
                           [--output PATH --format parquet|csv|show]
    python -m shoplens load --location PATH --source DIR --start DAY --end DAY
    python -m shoplens daily|weekly|product|export --location PATH

``JOB`` is a function of ``shoplens.plans.jobs`` (for example ``load_range``,
``refresh_all`` or ``daily_metrics_by_country``). Jobs that maintain tables
use the named database (created at ``--location`` if missing), or a scratch
warehouse under ``spark.checkpoint.dir`` when none is named. Days are
``yyyyMMdd``; a job that doesn't take the given ones refuses to run. The job's
result is shown, or written to ``--output`` (which must not exist yet).

The second and third form run one step of the scheduled refresh on the
database in a folder, where it finds what earlier processes left.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shoplens.plans import jobs
from shoplens.plans.steps import STEPS, run_step
from shoplens.sources.tables import open_warehouse


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "loaded"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=[*_job_names(), *STEPS])
    parser.add_argument("--source", help="folder holding the source tables")
    parser.add_argument("--database", help="warehouse database for table-maintaining jobs")
    parser.add_argument("--location", help="folder for the database if it is created")
    parser.add_argument("--day", help="the day to load")
    parser.add_argument("--start", help="first day of a range")
    parser.add_argument("--end", help="last day of a range")
    parser.add_argument("--days", dest="entries", type=lambda x: x.split(","), help="a list of days")
    parser.add_argument("--output", help="write the job's result here")
    parser.add_argument("--format", default="show", choices=["show", "parquet", "csv"])
    args = parser.parse_args(argv)
    if args.job in STEPS:
        if not args.location or (args.job == "load" and not (args.source and args.start and args.end)):
            parser.error("a step needs --location, and load also --source, --start and --end")
        load = {"source_dir": args.source, "start": args.start, "end": args.end} if args.job == "load" else {}
        spark = SparkSession.builder.appName(f"shoplens-{args.job}").getOrCreate()
        print(f"{args.job}: {run_step(spark, args.job, args.location, **load)} rows")
        return
    if not args.source:
        parser.error(f"{args.job} needs --source")
    params = inspect.signature(getattr(jobs, args.job)).parameters
    given = {x: getattr(args, x) for x in ("day", "start", "end", "entries") if getattr(args, x) is not None}
    if unknown := [x for x in given if x not in params]:
        parser.error(f"{args.job} doesn't take {', '.join(unknown)}")

    spark = SparkSession.builder.appName(f"shoplens-{args.job}").getOrCreate()
    job = getattr(jobs, args.job)
    kwargs = dict(given)
    if args.database and "warehouse" in params:
        kwargs["warehouse"] = open_warehouse(spark, args.database, args.location)
    result = job(spark, args.source, **kwargs)
    if args.format == "show" or not args.output:
        result.show(50, truncate=False)
    else:
        result.write.format(args.format).option("header", True).save(args.output)


if __name__ == "__main__":
    main()
