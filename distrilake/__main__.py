"""Run one job over an export folder from the command line.

    python -m distrilake <job> <folder> [--out PATH] [--show N] [--master URL]

``<job>`` is a job name from ``distrilake.plans`` (for example
``end_to_end_load``, ``sales_by_region``, ``load_sales``).  The result is
written as Parquet to ``--out`` if given, otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib

JOB_MODULES = ("medallion", "ingest", "quality", "star", "kpis", "reconcile", "governance", "reports", "planning", "refresh")


def find_job(name: str):
    """The job function called ``name`` in one of the jobs modules."""
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"distrilake.plans.{module_name}")
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__:
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv=None) -> None:
    """Parse the command line, run the job in a Spark session and write or show its result."""
    parser = argparse.ArgumentParser(prog="python -m distrilake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name from distrilake.plans, e.g. end_to_end_load or sales_by_region")
    parser.add_argument("folder", help="export folder holding one <feed>.parquet file per feed")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"distrilake {args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = find_job(args.job)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
