"""Run one job from the command line.

    python -m popframe.cli JOB --tables DIR [--out PATH] [--format parquet|csv|show]

JOB is any job of ``popframe.plans`` (reports, census, portal, loads,
dashboard) or ``stream_monthly_totals``; DIR holds the ``<table>.parquet``
inputs.  Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from popframe.plans import census, dashboard, loads, portal, reports
from popframe.streaming import monthly_totals

_MODULES = (reports, census, portal, loads, dashboard, monthly_totals)


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function called ``name`` in the plan modules."""
    for module in _MODULES:
        fn = getattr(module, name, None)
        if (callable(fn) and getattr(fn, "__module__", "") == module.__name__
                and not name.startswith("_")
                and list(inspect.signature(fn).parameters)[:2] == ["spark", "table_dir"]):
            return fn
    raise SystemExit(f"unknown job: {name}")


def run(spark: SparkSession, job: str, tables: str, out: str | None = None, fmt: str = "parquet") -> DataFrame:
    df = find_job(job)(spark, tables)
    if out is None or fmt == "show":
        df.show(20, truncate=False)
    elif fmt == "csv":
        df.write.mode("errorifexists").option("header", True).csv(out)
    else:
        df.write.mode("errorifexists").parquet(out)
    return df


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one popframe job.")
    parser.add_argument("job")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="output folder (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "show"])
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while running")
    args = parser.parse_args(argv)
    spark = (SparkSession.builder.appName(f"popframe-{args.job}")
             .config("spark.ui.enabled", "true" if args.ui else "false")
             .getOrCreate())
    run(spark, args.job, args.tables, args.out, args.format)


if __name__ == "__main__":
    main()
