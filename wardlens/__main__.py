"""Run one report from the command line.

    python -m wardlens top_departments_by_revenue /data/hospital --start 2019-01-01 --end 2019-12-31
    spark-submit --py-files wardlens.zip wardlens/__main__.py patient_kpis /data/hospital --show 20
    python -m wardlens revenue_by_payer /data/hospital --csv /exports/revenue_by_payer

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are taken from ``spark-submit`` or ``spark-defaults.conf``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from wardlens import jobs
from wardlens.schema import Period
from wardlens.sources.csv_files import write_report_csv


def available_jobs() -> dict[str, object]:
    """Every ``(spark, data_dir, ...)`` job of ``wardlens.jobs``."""
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    runnable = available_jobs()
    parser = argparse.ArgumentParser(prog="wardlens", description="Run one hospital-encounter report.")
    parser.add_argument("job", choices=sorted(runnable), metavar="job", help="report to run, e.g. patient_kpis")
    parser.add_argument("data_dir", help="folder holding encounters.parquet (and intake or request tables)")
    parser.add_argument("--start", help="first day of the period, yyyy-MM-dd")
    parser.add_argument("--end", help="last day of the period, yyyy-MM-dd")
    parser.add_argument("--show", type=int, default=50, help="rows to print (default 50)")
    parser.add_argument("--csv", help="write the result as one headed CSV file into this new folder")
    args = parser.parse_args(argv)

    fn = runnable[args.job]
    kwargs = {}
    if args.start or args.end:
        if "period" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} reads the whole table and takes no period")
        if not (args.start and args.end):
            parser.error("give both --start and --end")
        kwargs["period"] = Period.of(args.start, args.end)

    spark = SparkSession.builder.appName(f"wardlens-{args.job}").getOrCreate()
    result = fn(spark, args.data_dir, **kwargs)
    if args.csv:
        write_report_csv(result, args.csv)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
