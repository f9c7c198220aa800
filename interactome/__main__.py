"""Run one job over a folder of tables: ``python -m interactome JOB TABLES_DIR [--output PATH]``.

Without ``--output`` the first rows are printed; with it the result is written
as Parquet.  Under ``spark-submit`` the cluster's session settings apply.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from interactome import jobs


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="interactome", description=__doc__)
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"interactome-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
